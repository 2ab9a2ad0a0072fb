WITH entries AS (
    SELECT lower(network) || '_sites' AS dimension, site_id AS entry_id, site_code AS code,
        site_name AS label, aqs_site_code AS aqs_code, state_code, county, latitude, longitude, NULL AS units
    FROM {{clean_sites}}
    UNION ALL
    SELECT 'params', param_id, param_code, param_name, aqs_param_code, NULL, NULL, NULL, NULL, units
    FROM {{clean_params}}
)
SELECT nullif(COLUMNS(* EXCLUDE (latitude, longitude, units)), 'NA'), latitude, longitude,
    nullif(units, 'NA') AS units
FROM entries
