SELECT *, table_relationship_count = 0 AS table_is_isolated
FROM (
    SELECT t.*,
           (SELECT count(*) FROM model_fields f WHERE f.dataset_id = t.dataset_id
               AND f.table_name = t.table_name AND NOT is_measure) AS table_column_count,
           (SELECT count(*) FROM model_fields f WHERE f.dataset_id = t.dataset_id
               AND f.table_name = t.table_name AND is_measure) AS table_measure_count,
           (SELECT count(*) FROM model_relationships r WHERE r.dataset_id = t.dataset_id
               AND t.table_name IN (from_table, to_table)) AS table_relationship_count
    FROM (SELECT dataset_id, table_name FROM model_tables
          UNION SELECT dataset_id, table_name FROM model_fields) t
    SEMI JOIN scanned_datasets USING (dataset_id))
