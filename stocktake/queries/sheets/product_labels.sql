SELECT product AS label, count(*) AS cell_count, count(DISTINCT city) AS city_count, is_fuel,
       product IN ('87', '91', 'dsl') AS is_main_fuel, main_fuel, is_total, base_product
FROM sheet_labels
WHERE product <> ''
GROUP BY ALL
