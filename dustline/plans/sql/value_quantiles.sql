SELECT param_name, units, unnest([0.1, 0.25, 0.5, 0.75, 0.9]::DOUBLE[]) AS probability, n_values,
    unnest(quantiles) AS quantile_value
FROM (
    SELECT param_name, units, count(*) AS n_values,
        quantile_cont(fact_value, [0.1, 0.25, 0.5, 0.75, 0.9]) AS quantiles
    FROM {{read_measurements}}
    WHERE fact_value IS NOT NULL
    GROUP BY ALL
)
