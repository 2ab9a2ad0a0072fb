SELECT site_code, fact_date, param_name, avg(DISTINCT fact_value) AS cell
FROM {{read_measurements}}
GROUP BY ALL
