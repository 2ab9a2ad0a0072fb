WITH places AS MATERIALIZED {{site_lookups}}
SELECT network, site_code, n_rows,
    CASE WHEN own.lookup IS NOT NULL THEN 'site' WHEN aqs.lookup IS NOT NULL THEN 'alias' ELSE 'none' END
        AS matched_by,
    coalesce(own.latitude, aqs.latitude) AS latitude,
    coalesce(own.longitude, aqs.longitude) AS longitude
FROM (SELECT network, site_code, count(*) AS n_rows FROM {{normalized_feeds}} GROUP BY ALL)
LEFT JOIN places own ON own.lookup = lower(network) || '_by_site' AND own.lookup_code = site_code
LEFT JOIN places aqs ON aqs.lookup = lower(network) || '_by_aqs' AND aqs.lookup_code = site_code
