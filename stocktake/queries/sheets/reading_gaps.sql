WITH numbered AS (
    SELECT *, row_number() OVER (tank ORDER BY sheet_date, col_idx) AS place,
           count(*) OVER tank AS places
    FROM tank_readings
    WHERE product NOT ILIKE '%total%'
    WINDOW tank AS (PARTITION BY city, site, product, tank_number)
), missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY city, site, product, tank_number
                                         ORDER BY place) AS gap
    FROM numbered
    WHERE reading IS NULL
)
SELECT city, site, product, tank_number, arg_min(col_idx, place) AS first_col_idx,
       min(sheet_date) AS first_date, max(sheet_date) AS last_date, count(*) AS missing_readings,
       bool_or(place = places) AS is_open
FROM missing
GROUP BY city, site, product, tank_number, gap
