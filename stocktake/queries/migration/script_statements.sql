WITH lines AS (
    SELECT *, regexp_matches(line, '(?i)^[\t-\r\x{85}\pZ]*CREATE[\t-\r\x{85}\pZ]+TABLE') AS opens,
           NOT opens AND regexp_matches(line, ';[\t-\r\x{85}\pZ]*$') AS closes
    FROM (SELECT dataset_id, unnest(string_split(script_text, chr(10))) AS line,
                 generate_subscripts(string_split(script_text, chr(10)), 1) AS line_no
          FROM script_file_scan)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY dataset_id ORDER BY line_no)::INT
              AS statement_no
    FROM lines
), kept AS (
    SELECT *
    FROM numbered
    WHERE statement_no > 0
    QUALIFY count(*) FILTER (closes) OVER (PARTITION BY dataset_id, statement_no ORDER BY line_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT dataset_id, statement_no,
       regexp_replace(string_agg(line, chr(10) ORDER BY line_no),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS statement_text,
       coalesce(nullif(regexp_extract(
           statement_text,
           '(?i)CREATE[\t-\r\x{85}\pZ]+TABLE[\t-\r\x{85}\pZ]+\[?([^\t-\r\x{85}\pZ\]]+)', 1), ''),
           'Statement ' || statement_no) AS log_name,
       coalesce(nullif(regexp_extract(
           statement_text,
           '(?i)^CREATE[\t-\r\x{85}\pZ]+TABLE[\t-\r\x{85}\pZ]*\[([^\]]+)\]', 1), ''),
           log_name) AS table_name,
       CASE WHEN length(statement_text) > 200 THEN statement_text[:200] || '...'
            ELSE statement_text END AS snippet
FROM kept
GROUP BY dataset_id, statement_no
