SELECT city, site, product, tank_number, col_idx, sheet_date, amount AS two_month_avg
FROM stated_averages
WHERE section_name = 'two_month_averages'
