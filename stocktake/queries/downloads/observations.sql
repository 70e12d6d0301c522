-- The readings that each download states, from the rightmost column of each date.
SELECT d.*, site, product, tank_number, sheet_date, reading
FROM tank_readings r
JOIN readable_downloads d ON d.sheet = r.city
QUALIFY col_idx = max(col_idx) OVER (PARTITION BY sheet, sheet_date) AND reading IS NOT NULL
