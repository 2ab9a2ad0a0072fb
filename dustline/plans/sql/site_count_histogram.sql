WITH sites AS MATERIALIZED {{site_counts}}, bins AS (
    SELECT low, span, unnest(range(if(span = 0, 1, 30)))::INT AS bin_index
    FROM (SELECT min(n_obs) AS low, max(n_obs) - min(n_obs) AS span FROM sites HAVING count(*) > 0)
)
SELECT bin_index, low + bin_index * span / 29 AS bin_center, count(n_obs) AS n_sites
FROM bins LEFT JOIN sites ON span = 0 OR (
    58 * (n_obs - low) > (2 * bin_index - 1) * span AND 58 * (n_obs - low) <= (2 * bin_index + 1) * span
)
GROUP BY ALL
