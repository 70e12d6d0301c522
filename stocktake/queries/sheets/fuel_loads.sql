SELECT city, site, product, col_idx, sheet_date, amount AS load_total
FROM section_figures
WHERE section_name = 'fuel_loads' AND is_fuel AND amount IS NOT NULL
  AND tank_number = CASE WHEN is_total THEN product_rows ELSE 1 END
  AND sheet_date <= DATE '2025-10-31'
