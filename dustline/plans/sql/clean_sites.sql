WITH cells AS (
    SELECT network, sheet_row, nullif(trim(COLUMNS(
        ['site_id', 'site_code', 'site_name', 'state_code', 'county', 'latitude', 'longitude', 'aqs_code']
    ), ' ' || chr(9)), '')
    FROM {{site_sheets}}
), numbers AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(latitude, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS latitude,
        try_cast(regexp_extract(longitude, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS longitude
    )
    FROM cells
)
SELECT network, site_id, site_code,
    nullif(trim(regexp_replace(site_name, '[\s\v\x{85}\pZ]+', ' ', 'g'), ' '), '') AS site_name,
    state_code, county,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    aqs_code AS aqs_site_code
FROM numbers JOIN {{parse_site_dates}} USING (network, sheet_row)
WHERE site_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY network, site_code
    ORDER BY recency_date DESC NULLS LAST, start_date DESC NULLS LAST, sheet_row
) = 1
