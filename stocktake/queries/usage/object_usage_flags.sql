SELECT dataset_id, object_type, table_name, object_name, full_name, is_direct IS NOT NULL AS is_used
FROM (
    SELECT dataset_id, object_type, table_name, field_name AS object_name, full_name
    FROM named_fields
    UNION ALL
    SELECT dataset_id, 'Table', table_name, table_name, table_name FROM model_tables)
SEMI JOIN scanned_datasets USING (dataset_id)
LEFT JOIN used_object_closure USING (object_type, full_name)
