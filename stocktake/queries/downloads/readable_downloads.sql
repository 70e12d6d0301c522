-- The well-formed downloads, numbered from oldest to newest within their city.
SELECT download_id, city, fetched_at, download_id::VARCHAR AS sheet,
       row_number() OVER (PARTITION BY city ORDER BY fetched_at, download_id) AS place,
       row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, download_id DESC) = 1
           AS is_newest
FROM csv_fields
GROUP BY download_id, city, fetched_at
HAVING NOT bool_or(is_unclosed) AND max(col_idx) = max(col_idx) FILTER (row_idx = 0)
