SELECT site_code, count(*) AS n_obs
FROM {{read_measurements}}
WHERE param_name = 'Chlorine (Fine)'
GROUP BY ALL
