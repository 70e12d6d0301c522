SELECT workspace_id, workspace_name, dataset_id, dataset_name, object_type, table_name,
       object_name, full_name, data_type, is_hidden, definition
FROM (
    SELECT *, 'Table' AS object_type, table_name AS full_name FROM model_tables
    UNION ALL BY NAME
    SELECT *, field_name AS object_name, formula AS definition FROM named_fields
    UNION ALL BY NAME
    SELECT *, 'Expression' AS object_type, m_code AS definition FROM model_expressions)
JOIN scanned_datasets USING (dataset_id)
