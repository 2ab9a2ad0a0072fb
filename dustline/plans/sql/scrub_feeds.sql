SELECT * REPLACE (
    nullif(nullif(fact_value, -999), -777) AS fact_value, nullif(nullif(mdl, -999), -777) AS mdl
)
FROM (
    SELECT network, site_code, poc, fact_date, feed_code, units, fact_value, mdl, count(*) AS n_copies
    FROM {{normalized_feeds}}
    GROUP BY ALL
)
