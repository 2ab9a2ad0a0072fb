SELECT column_name, count(cell) AS n_values, min(cell) AS min_value, max(cell) AS max_value,
    coalesce(min(cell) < max(cell), false) AS kept
FROM {{element_names}} LEFT JOIN {{wide_cells}} USING (param_name)
GROUP BY column_name
