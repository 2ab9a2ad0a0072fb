SELECT (row_number() OVER (
    ORDER BY site_code, fact_date, param_name, units, network, poc, fact_value, mdl, longitude, latitude
))::INT AS sort_position, * EXCLUDE (fact_year)
FROM {{finite_archive}}
WHERE aqs_param_code = '88115' AND fact_year = 2021
QUALIFY sort_position <= 10
