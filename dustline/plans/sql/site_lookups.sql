WITH sites AS MATERIALIZED {{clean_sites}}, keyed AS (
    SELECT lower(network) || '_by_site' AS lookup, site_code AS code, * FROM sites
    UNION ALL
    SELECT 'csn_by_aqs', aqs_site_code, * FROM sites WHERE network = 'CSN'
)
SELECT lookup, if(regexp_full_match(code, '[0-9]{1,8}'), lpad(code, 9, '0'), code) AS lookup_code,
    latitude, longitude
FROM keyed
WHERE code <> 'NA'
QUALIFY row_number() OVER (PARTITION BY lookup, lookup_code ORDER BY site_code) = 1
