SELECT report_id, u.object_type, full_reference, u.dataset_id,
       CASE WHEN d.dataset_id IS NULL THEN 'no_dataset'
            WHEN f.dataset_id IS NOT NULL THEN 'wrong_kind'
            WHEN t.dataset_id IS NULL THEN 'no_table'
            ELSE 'no_field' END AS reason
FROM report_object_usage u
LEFT JOIN datasets d ON d.dataset_id = u.dataset_id
LEFT JOIN model_tables t ON t.dataset_id = u.dataset_id AND t.table_name = u.table_name
LEFT JOIN named_fields f
  ON f.dataset_id = u.dataset_id AND f.table_name = u.table_name AND field_name = object_name
WHERE u.object_type <> 'Table' AND f.object_type IS DISTINCT FROM u.object_type
