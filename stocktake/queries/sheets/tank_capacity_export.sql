SELECT city, site, row_idx, product, tank_number, setting AS tank_size, is_total
FROM main_fuel_settings
WHERE section_name = 'tank_sizes'
