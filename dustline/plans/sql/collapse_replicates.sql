SELECT site_code, fact_date, param_name, aqs_param_code, units, network, min(poc) AS poc,
    avg(fact_value) AS fact_value, avg(mdl) AS mdl, min(longitude) AS longitude,
    min(latitude) AS latitude, year(fact_date)::INT AS fact_year, count(*) AS n_replicates
FROM {{lowest_poc}}
GROUP BY ALL
