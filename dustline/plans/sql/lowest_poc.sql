WITH parsed AS (
    SELECT *, try_cast(regexp_extract(trim(poc, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM {{finite_archive}}
), numbered AS (
    SELECT * REPLACE (if(isfinite(number), number, NULL) AS number) FROM parsed
)
SELECT * EXCLUDE (number, fact_year)
FROM numbered
WINDOW reading AS (PARTITION BY site_code, fact_date, param_name, aqs_param_code, units, network)
QUALIFY CASE
    WHEN count(number) OVER reading > 0 THEN number = min(number) OVER reading
    ELSE row_number() OVER (reading ORDER BY fact_value, mdl, poc, longitude, latitude) = 1
END
