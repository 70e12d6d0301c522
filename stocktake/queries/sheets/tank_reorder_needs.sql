SELECT city, site, product, tank_number, sheet_date AS reading_date, reading, tank_size,
       desired_level, reading / tank_size AS fill_ratio,
       CASE WHEN desired_level IS NOT NULL THEN greatest(desired_level - reading, 0) END
           AS shortfall
FROM tank_readings
LEFT JOIN tank_sizes USING (city, site, product, tank_number)
LEFT JOIN inventory_settings USING (city, site, product, tank_number)
WHERE reading IS NOT NULL AND product NOT ILIKE '%total%'
QUALIFY row_number() OVER (PARTITION BY city, site, product, tank_number
                           ORDER BY sheet_date DESC, col_idx DESC) = 1
