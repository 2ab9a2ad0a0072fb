SELECT aqs_param_code, param_name, network, site_code, fact_date, longitude, latitude,
    fact_value < mdl AS censored, ln(if(fact_value < mdl, NULL, fact_value)) AS log_value, ln(mdl) AS log_limit
FROM {{collapse_replicates}}
WHERE units = 'ug/m^3' AND aqs_param_code <> '' AND mdl > 0
    AND COLUMNS(['site_code', 'fact_date', 'fact_value', 'longitude', 'latitude']) IS NOT NULL
