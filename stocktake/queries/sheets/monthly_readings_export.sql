SELECT city, site, product, col_idx, sheet_date,
       list_resize(list(amount ORDER BY tank_number), max(count(*)) OVER ()) AS readings
FROM section_figures
WHERE section_name = 'tank_readings' AND product IN ('87', '91', 'dsl')
  AND year(sheet_date) = 2025 AND month(sheet_date) = 9
GROUP BY city, site, product, col_idx, sheet_date
