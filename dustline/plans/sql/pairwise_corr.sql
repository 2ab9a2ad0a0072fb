WITH cells AS MATERIALIZED (
    SELECT * FROM {{wide_cells}} SEMI JOIN {{element_names}} USING (param_name) WHERE cell IS NOT NULL
), kept AS (
    SELECT param_name AS var1, list(param_name) OVER () AS partners
    FROM cells
    GROUP BY param_name
    HAVING min(cell) < max(cell)
), overlap AS (
    SELECT a.param_name AS var1, b.param_name AS var2, count(*) AS n_pairs,
        if(min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell), corr(a.cell, b.cell), NULL) AS correlation
    FROM cells a
    JOIN cells b ON a.site_code IS NOT DISTINCT FROM b.site_code AND a.fact_date IS NOT DISTINCT FROM b.fact_date
    GROUP BY 1, 2
)
SELECT var1, var2, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT var1, unnest(partners) AS var2 FROM kept) LEFT JOIN overlap USING (var1, var2)
