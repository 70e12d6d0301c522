SELECT city, site, product, col_idx, sheet_date, count(*)::INT AS tank_count,
       list_resize(list(reading ORDER BY tank_number), max(count(*)) OVER ()) AS readings
FROM tank_readings
GROUP BY city, site, product, col_idx, sheet_date
