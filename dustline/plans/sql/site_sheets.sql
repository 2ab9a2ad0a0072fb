SELECT 'CSN' AS network, * FROM csn_sites
UNION ALL
SELECT 'IMPROVE', * FROM improve_sites
