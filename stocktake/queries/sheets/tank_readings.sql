SELECT city, site, product, tank_number, col_idx, sheet_date, amount AS reading
FROM section_figures
WHERE section_name = 'tank_readings' AND is_fuel AND sheet_date <= DATE '2025-10-31'
