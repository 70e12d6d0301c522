SELECT city, row_idx, col_idx, amount,
       CASE WHEN amount IS NOT NULL THEN 'number'
            WHEN coalesce(digits, '') = '' THEN 'blank'
            ELSE 'invalid' END AS status
FROM parsed_cells
WHERE row_idx >= 1 AND col_idx >= 6
