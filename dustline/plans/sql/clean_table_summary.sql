WITH readings AS MATERIALIZED (
    SELECT *, (aqs_param_code, param_name, units) AS param FROM {{build_measurements}} WHERE aqs_param_code <> ''
), gaps AS (
    SELECT param, fact_date - lag(fact_date) OVER (PARTITION BY param ORDER BY fact_date) AS gap
    FROM (SELECT DISTINCT param, fact_date FROM readings WHERE fact_date IS NOT NULL)
), intervals AS (
    SELECT param, median(gap::DOUBLE) AS time_res_days FROM gaps GROUP BY param
)
SELECT aqs_param_code, param_name, units, count(*) AS n_obs,
    count(DISTINCT [site_code]) AS n_sites, count(DISTINCT [fact_date]) AS n_days,
    min(fact_date) AS first_date, max(fact_date) AS last_date,
    min(fact_value) AS min_value, max(fact_value) AS max_value, min(mdl) AS min_mdl, max(mdl) AS max_mdl,
    avg((fact_value < mdl)::INT) AS prop_below_mdl, time_res_days
FROM readings LEFT JOIN intervals ON readings.param IS NOT DISTINCT FROM intervals.param
GROUP BY ALL
