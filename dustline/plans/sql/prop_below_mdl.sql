SELECT param_name, network, fact_year, count(*) AS n_obs, count(fact_value < mdl) AS n_compared,
    count(*) FILTER (fact_value < mdl) AS n_below, avg((fact_value < mdl)::INT) AS prop_below_mdl
FROM {{read_measurements}}
GROUP BY ALL
