WITH instruments AS (
    SELECT (site_code, fact_date, param_name, aqs_param_code, units, network) AS reading, param_name, units,
        try_cast(regexp_extract(trim(poc, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number,
        avg(fact_value) AS mean
    FROM archive_readings
    WHERE site_code IS NOT NULL AND fact_date IS NOT NULL AND isfinite(fact_value) AND isfinite(number)
    GROUP BY ALL
), lowest AS (
    SELECT reading, min(number) AS number, arg_min(mean, number) AS mean FROM instruments GROUP BY reading
)
SELECT param_name, units, count(*) AS n_pairs, avg(lowest.mean) AS mean_lowest,
    avg(other.mean) AS mean_other, sqrt(avg(pow(other.mean - lowest.mean, 2))) AS rms_difference
FROM instruments other
JOIN lowest ON other.reading IS NOT DISTINCT FROM lowest.reading AND other.number > lowest.number
GROUP BY ALL
