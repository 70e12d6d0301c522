-- Capacities and desired levels of the main fuels, with totals as tank 0.
SELECT city, site, section_name, row_idx, main_fuel AS product, setting, is_total,
       CASE WHEN is_total THEN 0 ELSE row_number() OVER (
           PARTITION BY city, site, section_name, main_fuel, is_total ORDER BY row_idx)
       END::INT AS tank_number
FROM section_rows
WHERE section_name IN ('tank_sizes', 'inventory_settings') AND main_fuel IS NOT NULL AND setting > 0
