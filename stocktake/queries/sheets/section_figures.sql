-- The number, if any, of each row of the plain daily sections in each date column.
SELECT r.*, d.col_idx, d.sheet_date, c.amount
FROM section_rows r
JOIN header_dates d ON d.city = r.city
LEFT JOIN parsed_cells c ON c.city = r.city AND c.row_idx = r.row_idx AND c.col_idx = d.col_idx
WHERE section_name IN ('tank_readings', 'tank_ullage', 'fuel_loads', 'actual_sales')
