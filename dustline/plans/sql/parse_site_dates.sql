WITH cells AS (
    SELECT network, sheet_row, kind, regexp_extract(
        trim(typed, ' ' || chr(9)),
        '^([0-9]{1,2}|[A-Za-z]+)[-/., ]+([0-9]{1,2})[-/., ]+([0-9]{4}|[0-9]{2})$',
        ['m', 'd', 'y']
    ) AS part
    FROM {{site_sheets}}
    UNPIVOT INCLUDE NULLS (typed FOR kind IN (start_date, end_date, data_start_date, data_end_date))
), dates AS (
    SELECT network, sheet_row, kind, try_strptime(
        CASE
            WHEN length(part.y) = 4 THEN nullif(part.y, '0000')
            WHEN part.y >= '69' THEN '19' || part.y
            ELSE '20' || part.y
        END || ' ' || part.d || ' ' || part.m,
        ['%Y %d %m', '%Y %d %B', '%Y %d %b']
    )::DATE AS parsed
    FROM cells
), versions AS (
    SELECT network, sheet_row,
        max(parsed) FILTER (kind = 'start_date') AS start_date,
        max(parsed) FILTER (kind = 'end_date') AS end_date,
        max(parsed) FILTER (kind = 'data_start_date') AS data_start_date,
        max(parsed) FILTER (kind = 'data_end_date') AS data_end_date
    FROM dates
    GROUP BY ALL
)
SELECT *, coalesce(data_end_date, end_date, data_start_date, start_date) AS recency_date FROM versions
