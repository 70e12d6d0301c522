SELECT city, site, product, tank_number, tank_size, count(*) AS checked,
       count(*) FILTER (abs(tank_size - reading - ullage) > 1) AS violations,
       max(abs(tank_size - reading - ullage)) AS max_abs_gap,
       max(sheet_date) FILTER (abs(tank_size - reading - ullage) > 1) AS last_violation_date
FROM tank_readings
JOIN tank_ullage USING (city, site, product, tank_number, col_idx, sheet_date)
JOIN tank_sizes USING (city, site, product, tank_number)
WHERE reading IS NOT NULL AND ullage IS NOT NULL
GROUP BY ALL
