SELECT param_name, count(*) AS n_obs, count(DISTINCT [poc]) AS n_pocs, min(fact_date) AS first_date,
    max(fact_date) AS last_date, count(DISTINCT date_trunc('month', fact_date)) AS n_months,
    avg(fact_value) AS mean_value, stddev_samp(fact_value) AS sd_value, median(mdl) AS median_mdl,
    max_correlation
FROM {{read_measurements}}
LEFT JOIN (
    SELECT var1 AS param_name, max(correlation) AS max_correlation
    FROM {{pairwise_corr}}
    WHERE var1 <> var2
    GROUP BY ALL
) USING (param_name)
GROUP BY ALL
