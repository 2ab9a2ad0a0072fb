WITH fresh AS MATERIALIZED (
    SELECT aqs_param_code, fact_year, true AS replaced, count(*) AS n_rows,
        count(fact_value) AS n_values, min(fact_value) AS min_value, max(fact_value) AS max_value
    FROM {{build_measurements}}
    WHERE fact_year BETWEEN 2020 AND 2024
    GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL BY NAME
SELECT earlier.*, false AS replaced
FROM {{write_measurements}} earlier
ANTI JOIN fresh
    ON earlier.aqs_param_code IS NOT DISTINCT FROM fresh.aqs_param_code AND earlier.fact_year = fresh.fact_year
