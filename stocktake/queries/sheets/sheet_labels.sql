-- The upper-cased labels of each row, with its product and the number in column 1.
SELECT city, row_idx,
       coalesce(max(upper(cell_text)) FILTER (col_idx = 1), '') AS c1,
       coalesce(max(upper(cell_text)) FILTER (col_idx = 3), '') AS c3,
       coalesce(max(upper(cell_text)) FILTER (col_idx = 4), '') AS c4,
       max(amount) FILTER (col_idx = 1) AS setting,
       max(trimmed) FILTER (col_idx = 4) AS product,
       regexp_matches(product, '87|88|91|dsl|racing|red') AS is_fuel,
       contains(lower(product), 'total') AS is_total,
       regexp_replace(replace(lower(product), 'total', ''),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS fuel,
       CASE WHEN is_total THEN fuel ELSE product END AS base_product,
       CASE WHEN contains(product, '87') THEN '87'
            WHEN contains(product, '91') THEN '91'
            WHEN contains(lower(product), 'dsl') THEN 'dsl' END AS main_fuel
FROM parsed_cells
WHERE col_idx IN (1, 3, 4)
GROUP BY city, row_idx
