SELECT aqs_param_code, param_name, poc, count(*) AS n_obs FROM {{read_measurements}} GROUP BY ALL
