WITH both_releases AS (
    SELECT site_code, fact_date, aqs_param_code, poc, true AS is_old FROM archive_readings
    UNION ALL
    SELECT site_code, fact_date, aqs_param_code, poc, false FROM {{collapse_replicates}}
), keys AS (
    SELECT site_code, fact_date, nullif(aqs_param_code, '') AS aqs_param_code, poc,
        count(*) FILTER (is_old) AS before, count(*) FILTER (NOT is_old) AS after
    FROM both_releases
    GROUP BY ALL
)
SELECT aqs_param_code, year(fact_date)::INT AS fact_year,
    sum(before)::BIGINT AS old_rows, count(*) FILTER (before > 0) AS old_keys,
    count(*) FILTER (before > 1) AS old_dup_keys, old_rows - old_keys AS old_extra_rows,
    sum(after)::BIGINT AS new_rows, count(*) FILTER (after > 0) AS new_keys,
    count(*) FILTER (after > 1) AS new_dup_keys, new_rows - new_keys AS new_extra_rows,
    count(*) FILTER (before > 1 AND after = 1) AS n_resolved,
    count(*) FILTER (after = 0) AS n_dropped, count(*) FILTER (before = 0) AS n_added
FROM keys
GROUP BY 1, 2
