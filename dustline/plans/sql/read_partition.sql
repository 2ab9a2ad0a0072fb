SELECT site_code, poc, fact_date, aqs_param_code, fact_value, mdl, longitude, latitude
FROM {{finite_archive}}
WHERE aqs_param_code = '88115' AND fact_year = 2021
