-- Every column whose header is a date, past or future.
SELECT city, col_idx, try_strptime(cell_text, '%b-%d-%y')::DATE AS sheet_date
FROM parsed_cells
WHERE row_idx = 0 AND col_idx >= 6
  AND regexp_full_match(cell_text, '[A-Za-z]{3}-[0-9]{1,2}-[0-9]{2}')
  AND sheet_date IS NOT NULL
