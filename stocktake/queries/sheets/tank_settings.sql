-- Capacities and desired levels: the single tanks, or else the last total.
SELECT city, site, section_name, base_product AS product, setting,
       CASE WHEN is_total THEN 1 ELSE row_number() OVER (
           PARTITION BY city, site, section_name, base_product, is_total ORDER BY row_idx)
       END::INT AS tank_number
FROM section_rows
WHERE section_name IN ('tank_sizes', 'inventory_settings') AND is_fuel AND setting > 0
WINDOW same_product AS (PARTITION BY city, site, section_name, base_product)
QUALIFY NOT is_total
     OR bool_and(is_total) OVER same_product AND row_idx = max(row_idx) OVER same_product
