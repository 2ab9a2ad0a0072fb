WITH parsed AS (
    SELECT *, try_cast(regexp_extract(trim(poc, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM {{harmonized_feeds}}
), numbered AS (
    SELECT * REPLACE (if(isfinite(number), number, NULL) AS number) FROM parsed
), kept AS (
    SELECT * FROM numbered
    WINDOW reading AS (PARTITION BY site_code, fact_date, param_name, aqs_param_code, units, network)
    QUALIFY CASE
        WHEN count(number) OVER reading > 0 THEN number = min(number) OVER reading
        ELSE row_number() OVER (reading ORDER BY fact_value, mdl, poc) = 1
    END
)
SELECT site_code, fact_date, param_name, aqs_param_code, units, network, min(poc) AS poc,
    avg(fact_value) AS fact_value, avg(mdl) AS mdl, min(longitude) AS longitude,
    min(latitude) AS latitude, year(fact_date)::INT AS fact_year
FROM kept
GROUP BY ALL
