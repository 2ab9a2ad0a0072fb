SELECT param_name,
    string_agg('POC ' || coalesce(poc, 'NA') || ': ' || n, '; ' ORDER BY poc NULLS LAST) AS poc_counts
FROM (SELECT param_name, poc, count(*) AS n FROM {{read_measurements}} GROUP BY ALL)
GROUP BY param_name
HAVING count(*) > 1
