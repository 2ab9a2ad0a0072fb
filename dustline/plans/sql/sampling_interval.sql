SELECT network, site_code, param_name, count(fact_date) AS n_dates,
    median(gap::DOUBLE) AS time_res_days, max(gap)::INT AS max_gap_days
FROM (
    SELECT *,
        fact_date - lag(fact_date) OVER (PARTITION BY network, site_code, param_name ORDER BY fact_date) AS gap
    FROM (SELECT DISTINCT network, site_code, param_name, fact_date FROM {{read_measurements}})
)
GROUP BY ALL
