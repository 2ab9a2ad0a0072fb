WITH cells AS (
    SELECT sheet_row, nullif(trim(COLUMNS(* EXCLUDE (sheet_row)), ' ' || chr(9)), '') FROM param_sheet
), named AS (
    SELECT sheet_row, param_id, param_code,
        nullif(trim(regexp_replace(param_name, '[\s\v\x{85}\pZ]+', ' ', 'g'), ' '), '') AS param_name,
        units, aqs_code AS aqs_param_code
    FROM cells
)
SELECT * FROM named
WHERE param_name IS NOT NULL AND coalesce(param_code, aqs_param_code) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY param_code, aqs_param_code ORDER BY sheet_row) = 1
