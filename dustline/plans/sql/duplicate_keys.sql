SELECT site_code, fact_date, aqs_param_code, poc, count(*) AS n_rows,
    count(DISTINCT fact_value) AS n_values, min(fact_value) AS min_value, max(fact_value) AS max_value
FROM {{finite_archive}}
GROUP BY ALL
HAVING count(*) > 1
