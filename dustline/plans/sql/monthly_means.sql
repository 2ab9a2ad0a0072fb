SELECT param_name, date_trunc('month', fact_date)::DATE AS year_month, avg(fact_value) AS mean_value
FROM {{read_measurements}}
GROUP BY ALL
