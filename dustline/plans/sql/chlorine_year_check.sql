SELECT count(*) AS n_rows, count(*) - count(longitude + latitude) AS n_missing,
    100 * avg((longitude + latitude IS NULL)::INT) AS pct_missing
FROM {{build_measurements}}
WHERE aqs_param_code = '88115' AND fact_year = 2021
