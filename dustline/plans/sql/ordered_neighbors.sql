WITH samples AS {{complete_soil_samples}}
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, distance
FROM (
    SELECT a.sample_id, b.sample_id AS neighbor_id, sqrt(pow(a.x_m - b.x_m, 2) + pow(a.y_m - b.y_m, 2)) AS distance
    FROM samples a JOIN samples b ON b.sample_id < a.sample_id
)
QUALIFY neighbor_rank <= 10
