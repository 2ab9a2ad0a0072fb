SELECT *, row_number() OVER (ORDER BY n_pocs DESC, aqs_param_code, param_name) AS sort_position
FROM (
    SELECT aqs_param_code, param_name, count(DISTINCT [poc]) AS n_pocs,
        coalesce(string_agg(DISTINCT poc, ', ' ORDER BY poc), '') AS pocs, count(*) AS total_obs
    FROM {{read_measurements}}
    GROUP BY ALL
)
