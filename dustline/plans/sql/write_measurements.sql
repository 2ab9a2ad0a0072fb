SELECT nullif(aqs_param_code, '') AS aqs_param_code, fact_year, count(*) AS n_rows,
    count(fact_value) AS n_values, min(fact_value) AS min_value, max(fact_value) AS max_value
FROM {{finite_archive}}
GROUP BY 1, 2
