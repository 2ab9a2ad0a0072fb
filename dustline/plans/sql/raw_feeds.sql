SELECT 'CSN' AS network, site_code, poc, fact_date, aqs_param_code AS feed_code, units, fact_value,
    mdl, delivered_at
FROM csn_feed
UNION ALL
SELECT 'IMPROVE', site_code, poc, fact_date, param_code, units, fact_value, mdl, delivered_at
FROM improve_feed
