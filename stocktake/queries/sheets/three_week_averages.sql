SELECT city, site, product, tank_number, col_idx, sheet_date, amount AS three_week_avg
FROM stated_averages
WHERE section_name = 'three_week_averages'
