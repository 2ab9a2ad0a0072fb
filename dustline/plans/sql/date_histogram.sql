WITH counts AS (
    SELECT param_name, ceil((fact_date - DATE '1970-01-01' - 15) / 30)::INT AS bin, count(*) AS n_obs
    FROM {{read_measurements}}
    WHERE fact_date IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT DISTINCT param_name, min(bin) OVER () AS low, max(bin) OVER () AS high FROM counts
)
SELECT param_name, DATE '1970-01-01' + 30 * bin::INT AS bin_center, coalesce(n_obs, 0) AS n_obs
FROM (SELECT param_name, unnest(generate_series(low, high)) AS bin FROM spans)
LEFT JOIN counts USING (param_name, bin)
