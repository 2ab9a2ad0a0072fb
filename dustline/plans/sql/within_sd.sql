SELECT site_code, fact_date, param_name, units, network, poc, fact_value,
    avg(fact_value) OVER param AS mean_value, stddev_samp(fact_value) OVER param AS sd_value
FROM {{read_measurements}}
WHERE fact_value IS NOT NULL
WINDOW param AS (PARTITION BY param_name)
QUALIFY sd_value IS NOT NULL AND (
    fact_value BETWEEN mean_value - sd_value AND mean_value + sd_value
    OR min(fact_value) OVER param = max(fact_value) OVER param
)
