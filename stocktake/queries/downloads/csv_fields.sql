-- Every field of every download with status 200, split off together with its separator.
WITH pieces AS (
    SELECT download_id, city, fetched_at,
           unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(csv_text || chr(10),
                                     '(?:"(?:[^"]|"")*(?:"|\z))?[^,\r\n]*[,\r\n]?') AS found
        FROM (SELECT DISTINCT * FROM sheet_downloads WHERE http_status = 200))
), lines AS (
    SELECT *, piece[:-2] AS field,
           count(*) FILTER (piece[-1] <> ',') OVER (
               PARTITION BY download_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM pieces
), records AS (
    SELECT *
    FROM lines
    QUALIFY count(*) OVER (PARTITION BY download_id, line) > 1 OR trim(field, ' ' || chr(9)) <> ''
)
SELECT download_id, city, fetched_at,
       dense_rank() OVER (PARTITION BY download_id ORDER BY line) - 1 AS row_idx,
       row_number() OVER (PARTITION BY download_id, line ORDER BY place) - 1 AS col_idx,
       regexp_full_match(piece, '"([^"]|"")*') AS is_unclosed,
       CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                 || regexp_replace(field, '^"(?:[^"]|"")*"', '')
            ELSE field END AS cell_text
FROM records
