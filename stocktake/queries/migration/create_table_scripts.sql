SELECT *, format(E'-- Table: {}\n-- Usage: {} measures, {} relationships\n'
                 || E'CREATE TABLE [{}] (\n    {}\n);',
                 regexp_replace(table_name, '[\n-\r\x{85}\x{2028}\x{2029}]+', ' ', 'g'),
                 measures_count, relationships_count, replace(table_name, ']', ']]'),
                 array_to_string(column_definitions, E',\n    ')) AS statement_text
FROM (
    SELECT dataset_id, table_name, table_measure_count AS measures_count,
           table_relationship_count AS relationships_count,
           list(coalesce('[' || replace(column_name, ']', ']]') || '] ' || sql_type,
                         '[PlaceholderColumn] VARCHAR(1)') ORDER BY column_name)
               AS column_definitions
    FROM table_usage_rollup
    LEFT JOIN migration_columns USING (dataset_id, table_name)
    WHERE is_used
    GROUP BY ALL)
