WITH matches AS (
    SELECT dataset_id, table_name, statement_no, unnest(found) AS definition,
           generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(
              statement_text, '\[(?:[^\]\n]|\]\])+\] +[A-Za-z0-9]+(?:\([^)\n]*\))?') AS found
          FROM script_statements)
), scripted AS (
    SELECT dataset_id, table_name,
           replace(regexp_extract(definition, '^\[((?:[^\]\n]|\]\])+)\] ', 1), ']]', ']')
               AS column_name,
           first(regexp_replace(definition, '^\[(?:[^\]\n]|\]\])+\] +', '')
                 ORDER BY statement_no, place) AS script_type
    FROM matches
    GROUP BY ALL
)
SELECT dataset_id, table_name, column_name,
       CASE WHEN script_type IS NULL THEN 'missing'
            WHEN sql_type IS NULL THEN 'extra'
            WHEN upper(replace(sql_type, ' ', '')) <> upper(replace(script_type, ' ', ''))
                 THEN 'type' END AS drift,
       sql_type AS spec_type, script_type
FROM migration_columns
FULL JOIN scripted USING (dataset_id, table_name, column_name)
WHERE drift IS NOT NULL
  AND dataset_id IN (SELECT dataset_id FROM scanned_datasets
                     JOIN script_file_scan USING (dataset_id))
