WITH releases AS (
    SELECT 'Old parquet' AS dataset, site_code, fact_date, aqs_param_code, poc FROM archive_readings
    UNION ALL
    SELECT 'New parquet', site_code, fact_date, aqs_param_code, poc FROM {{build_measurements}}
), copies AS (
    SELECT *, count(*) AS n FROM releases
    WHERE aqs_param_code = '88115' AND year(fact_date) = 2021
    GROUP BY ALL
)
SELECT dataset, 'site_code, fact_date, aqs_param_code, poc' AS key_cols,
    coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS dup_keys, coalesce(sum(n - 1), 0)::BIGINT AS extra_rows
FROM (VALUES ('Old parquet'), ('New parquet')) AS labels(dataset) LEFT JOIN copies USING (dataset)
GROUP BY dataset
