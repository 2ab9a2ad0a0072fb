SELECT * REPLACE (
    if(isfinite(fact_value), fact_value, NULL) AS fact_value,
    if(isfinite(mdl), mdl, NULL) AS mdl,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(latitude), latitude, NULL) AS latitude
), year(fact_date)::INT AS fact_year
FROM archive_readings
