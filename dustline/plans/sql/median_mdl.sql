SELECT param_name, median(mdl) AS median_mdl FROM {{read_measurements}} WHERE mdl IS NOT NULL GROUP BY ALL
