SELECT * FROM soil_samples WHERE isfinite(COLUMNS(* EXCLUDE (sample_id, field_id)))
