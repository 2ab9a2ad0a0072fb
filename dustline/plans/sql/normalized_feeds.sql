SELECT * REPLACE (
    if(regexp_full_match(site_code, '[0-9]{1,8}'), lpad(site_code, 9, '0'), nullif(site_code, '')) AS site_code,
    nullif(poc, '') AS poc,
    nullif(feed_code, '') AS feed_code,
    nullif(units, '') AS units,
    if(isfinite(fact_value), fact_value, NULL) AS fact_value,
    if(isfinite(mdl), mdl, NULL) AS mdl
)
FROM {{raw_feeds}}
