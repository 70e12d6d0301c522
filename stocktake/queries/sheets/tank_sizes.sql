SELECT city, site, product, tank_number, setting AS tank_size
FROM tank_settings
WHERE section_name = 'tank_sizes'
