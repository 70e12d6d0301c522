WITH first_targets AS (
    SELECT DISTINCT ON (from_table, from_column)
           from_table AS table_name, from_column AS field_name, to_table, to_column
    FROM model_relationships
    SEMI JOIN scanned_datasets USING (dataset_id)
    ORDER BY relationship_id
)
SELECT dataset_id, table_name, field_name AS column_name, data_type, sql_type,
       true AS is_nullable, false AS is_primary_key, to_table IS NOT NULL AS is_foreign_key,
       to_table AS referenced_table, to_column AS referenced_column
FROM (SELECT dataset_id, table_name, object_name AS field_name
      FROM object_features WHERE object_type = 'column' AND is_used)
SEMI JOIN (SELECT * FROM table_usage_rollup WHERE is_used) USING (dataset_id, table_name)
JOIN column_type_mapping USING (dataset_id, table_name, field_name)
LEFT JOIN first_targets USING (table_name, field_name)
