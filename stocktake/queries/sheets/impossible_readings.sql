SELECT city, site, product, tank_number, col_idx, sheet_date, tank_size, reading,
       CASE WHEN ullage >= 0 AND ullage <= tank_size THEN tank_size - ullage END AS implied_reading
FROM tank_readings
JOIN tank_sizes USING (city, site, product, tank_number)
LEFT JOIN tank_ullage USING (city, site, product, tank_number, col_idx, sheet_date)
WHERE reading < 0 OR reading > tank_size
