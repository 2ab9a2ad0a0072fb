WITH listed AS (
    SELECT sheet_row, param_name, nullif(param_code, 'NA') AS param_code,
        nullif(units, 'NA') AS default_units, nullif(aqs_param_code, 'NA') AS aqs_param_code
    FROM {{clean_params}} SEMI JOIN {{element_names}} USING (param_name)
), keyed AS (
    SELECT 'CSN' AS network, aqs_param_code AS feed_code, * FROM listed
    UNION ALL
    SELECT 'IMPROVE', param_code, * FROM listed
)
SELECT network, feed_code, param_name, default_units, aqs_param_code
FROM keyed
WHERE feed_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY network, feed_code ORDER BY sheet_row) = 1
