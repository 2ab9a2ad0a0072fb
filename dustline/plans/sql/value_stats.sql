SELECT param_name, avg(fact_value) AS mean_value, stddev_samp(fact_value) AS sd_value,
    median(mdl) AS median_mdl
FROM {{read_measurements}}
GROUP BY ALL
