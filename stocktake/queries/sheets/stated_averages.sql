-- Both averages: they stand one or two rows below the row that names their product.
WITH tanks AS (
    SELECT b.city, site, section_name, product, row_idx + below AS figure_row,
           row_number() OVER (PARTITION BY b.city, site, section_name, product
                              ORDER BY row_idx)::INT AS tank_number
    FROM section_bounds b
    JOIN (VALUES ('three_week_averages', 1), ('two_month_averages', 2)) rule(section_name, below)
         USING (section_name)
    JOIN (SELECT city, max(row_idx) AS last_row FROM parsed_cells GROUP BY city) USING (city)
    JOIN sheet_labels l ON l.city = b.city AND is_fuel
    WHERE row_idx + below + 1 BETWEEN anchor_row + 1 AND least(end_row - 1, last_row)
)
SELECT t.*, d.col_idx, d.sheet_date, c.amount
FROM tanks t
JOIN sheet_date_axis d ON d.city = t.city
LEFT JOIN parsed_cells c ON c.city = t.city AND c.row_idx = figure_row AND c.col_idx = d.col_idx
