-- Every cell with its trimmed text and, where it is one, its number.
SELECT city, row_idx, col_idx, cell_text, trimmed, digits,
       CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(digits AS DOUBLE))
            THEN TRY_CAST(digits AS DOUBLE) END AS amount
FROM (
    SELECT *,
           regexp_replace(cell_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           regexp_replace(replace(cell_text, ',', ''),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS digits
    FROM sheet_cells)
