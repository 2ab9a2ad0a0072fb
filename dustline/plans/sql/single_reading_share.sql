SELECT network, param_name, count(*) AS n_site_days, count(*) FILTER (n = 1) AS n_single,
    count(*) FILTER (n > 1 AND pocs = 1) AS n_repeated, count(*) FILTER (pocs > 1) AS n_multi_poc,
    avg((n = 1)::INT) AS share_single
FROM (
    SELECT network, param_name, site_code, fact_date, count(*) AS n, count(DISTINCT [poc]) AS pocs
    FROM archive_readings
    GROUP BY ALL
)
GROUP BY ALL
