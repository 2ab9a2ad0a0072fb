WITH earlier AS (
    SELECT network, site_code, fact_date, aqs_param_code FROM archive_readings
), built AS MATERIALIZED (
    SELECT network, site_code, fact_date, aqs_param_code FROM {{build_measurements}}
), observations AS (
    SELECT 'both' AS place, * FROM (FROM earlier INTERSECT FROM built)
    UNION ALL
    SELECT 'old', * FROM (FROM earlier EXCEPT FROM built)
    UNION ALL
    SELECT 'new', * FROM (FROM built EXCEPT FROM earlier)
)
SELECT aqs_param_code, year(fact_date)::INT AS fact_year, count(*) FILTER (place = 'both') AS n_both,
    count(*) FILTER (place = 'old') AS n_only_old, count(*) FILTER (place = 'new') AS n_only_new
FROM observations
GROUP BY ALL
