WITH samples AS {{complete_soil_samples}}, sorted AS (
    SELECT list(moisture ORDER BY moisture) AS v, (count(*) - 1) // 10 AS below, (count(*) - 1) % 10 / 10 AS part
    FROM samples
), limited AS (
    SELECT *, (SELECT v[below + 1] + part * coalesce(v[below + 2] - v[below + 1], 0) FROM sorted) AS lod
    FROM samples
)
SELECT sample_id, if(moisture > lod, moisture, NULL) AS y, moisture <= lod AS censored, lod FROM limited
