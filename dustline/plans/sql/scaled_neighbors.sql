WITH samples AS (
    SELECT sample_id, x_m / 32 AS x, y_m / 32 AS y, elevation_m / 2 AS z
    FROM soil_profiles
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, field_id)))
)
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, distance
FROM (
    SELECT a.sample_id, b.sample_id AS neighbor_id,
        sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)) AS distance
    FROM samples a JOIN samples b ON b.sample_id < a.sample_id
)
QUALIFY neighbor_rank <= 10
