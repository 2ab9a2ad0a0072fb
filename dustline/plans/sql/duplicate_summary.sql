SELECT aqs_param_code, year(fact_date)::INT AS fact_year, sum(n)::BIGINT AS n_rows,
    count(*) AS distinct_keys, count(*) FILTER (n > 1) AS dup_keys, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT site_code, fact_date, aqs_param_code, poc, count(*) AS n FROM archive_readings GROUP BY ALL)
GROUP BY ALL
