SELECT sample_id, field_id, if(isfinite(moisture), moisture, NULL) AS y,
    [nitrate, total_nitrogen, ammonium, carbon, nitrous_oxide] AS x, [x_m, y_m] AS loc
FROM soil_samples
WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, field_id, moisture)))
