SELECT name.city,
       name.trimmed
           .regexp_replace('^[\p{Nd}\t-\r\x{85}\pZ]+[A-Za-z]?[\t-\r\x{85}\pZ]+', '')
           .regexp_replace('[\t-\r\x{85}\pZ|-]+$', '')
           .regexp_replace('[\t-\r\x{85}\pZ]+', ' ', 'g') AS site,
       min(name.row_idx) AS site_row
FROM sheet_labels marker
JOIN parsed_cells name
  ON name.city = marker.city AND name.row_idx = marker.row_idx - 1 AND name.col_idx = 1
WHERE marker.row_idx >= 1 AND regexp_matches(marker.c1, 'INV\.? SETTING') AND name.trimmed <> ''
GROUP BY ALL
