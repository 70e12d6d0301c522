SELECT city, site, product, col_idx, sheet_date, amount AS sales_actual, is_total
FROM section_figures
WHERE section_name = 'actual_sales' AND regexp_matches(c4, '87|88|91|DSL|RACING|RED')
  AND tank_number = product_rows AND amount IS NOT NULL AND sheet_date <= DATE '2025-10-31'
