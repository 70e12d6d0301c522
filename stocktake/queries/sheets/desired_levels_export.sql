SELECT city, site, row_idx, product, tank_number, setting AS desired_level, is_total
FROM main_fuel_settings
WHERE section_name = 'inventory_settings'
