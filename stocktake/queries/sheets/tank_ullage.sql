SELECT city, site, product, tank_number, col_idx, sheet_date, amount AS ullage
FROM section_figures
WHERE section_name = 'tank_ullage' AND product IN ('87', '91', 'dsl')
  AND sheet_date <= DATE '2025-10-31'
