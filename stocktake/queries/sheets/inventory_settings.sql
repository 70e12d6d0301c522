SELECT city, site, product, tank_number, setting AS desired_level
FROM tank_settings
WHERE section_name = 'inventory_settings'
