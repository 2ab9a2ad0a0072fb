SELECT sample_id, unnest(['nitrate', 'ammonium']) AS outcome, unnest([nitrate, ammonium]) AS y,
    [moisture, total_nitrogen, carbon, nitrous_oxide] AS x, [x_m, y_m] AS loc
FROM {{complete_soil_samples}}
