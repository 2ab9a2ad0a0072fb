WITH loads AS (
    SELECT (site_code, fact_date, param_name, aqs_param_code, coalesce(units, default_units), network) AS reading,
        CASE
            WHEN max(delivered_at) < TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 'first'
            WHEN min(delivered_at) >= TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 'second'
            ELSE 'both'
        END AS seen_in
    FROM {{normalized_feeds}} JOIN {{param_lookups}} USING (network, feed_code)
    GROUP BY 1
)
SELECT clean.*, seen_in
FROM {{build_measurements}} clean
JOIN loads ON reading IS NOT DISTINCT FROM (site_code, fact_date, param_name, aqs_param_code, units, network)
