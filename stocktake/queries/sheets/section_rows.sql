-- The labelled rows inside each section, numbered downwards per product.
SELECT b.site, b.section_name, l.*,
       row_number() OVER (same_product ORDER BY row_idx)::INT AS tank_number,
       count(*) OVER same_product AS product_rows
FROM section_bounds b
JOIN sheet_labels l ON l.city = b.city AND row_idx >= anchor_row AND row_idx < end_row
WHERE row_idx > anchor_row OR section_name IN ('tank_ullage', 'fuel_loads', 'actual_sales')
WINDOW same_product AS (PARTITION BY b.city, site, section_name, product)
