WITH scrubbed AS (
    SELECT network, year(fact_date)::INT AS fact_year, sum(n_copies)::BIGINT AS raw, count(*) AS distinct_rows
    FROM {{scrub_feeds}}
    GROUP BY ALL
), numbered AS (
    SELECT *, try_cast(regexp_extract(trim(poc, ' '), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM {{harmonized_feeds}}
), readings AS (
    SELECT network, fact_date, count(*) AS n, list(number) FILTER (isfinite(number)) AS numbers
    FROM numbered
    GROUP BY site_code, fact_date, param_name, aqs_param_code, units, network
), cleaned AS (
    SELECT network, year(fact_date) AS fact_year, sum(n)::BIGINT AS listed, count(*) AS clean,
        sum(coalesce(len([x FOR x IN numbers IF x = list_min(numbers)]), 1))::BIGINT AS kept
    FROM readings
    GROUP BY 1, 2
)
SELECT s.network, s.fact_year, raw AS n_raw, raw - distinct_rows AS n_copies,
    distinct_rows - coalesce(listed, 0) AS n_other_params, coalesce(listed - kept, 0) AS n_other_pocs,
    coalesce(kept - clean, 0) AS n_averaged, coalesce(clean, 0) AS n_clean
FROM scrubbed s
LEFT JOIN cleaned c ON s.network = c.network AND s.fact_year IS NOT DISTINCT FROM c.fact_year
