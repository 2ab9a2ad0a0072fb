WITH places AS MATERIALIZED {{site_lookups}}
SELECT f.site_code, f.fact_date, p.param_name, p.aqs_param_code,
    coalesce(f.units, p.default_units) AS units, f.network, f.poc, f.fact_value, f.mdl,
    coalesce(own.longitude, aqs.longitude) AS longitude,
    coalesce(own.latitude, aqs.latitude) AS latitude
FROM {{scrub_feeds}} f
JOIN {{param_lookups}} p USING (network, feed_code)
LEFT JOIN places own ON own.lookup = lower(f.network) || '_by_site' AND own.lookup_code = f.site_code
LEFT JOIN places aqs ON aqs.lookup = lower(f.network) || '_by_aqs' AND aqs.lookup_code = f.site_code
