SELECT dataset_id, coalesce(dataset_name, 'Unknown') AS dataset_name,
       coalesce(workspace_name, 'Unknown') AS workspace_name,
       CASE WHEN workspace_id IS NULL THEN 'failed' ELSE 'success' END AS status,
       (SELECT count(*) FROM table_usage_rollup t WHERE t.dataset_id = ids.dataset_id AND is_used)
           AS tables_count,
       (SELECT count(*) FROM migration_columns c WHERE c.dataset_id = ids.dataset_id)
           AS columns_count,
       (SELECT coalesce(string_agg(statement_text, E'\n\n' ORDER BY table_name), '')
        FROM create_table_scripts s WHERE s.dataset_id = ids.dataset_id) AS create_table_sql,
       CASE WHEN workspace_id IS NULL THEN 'Dataset ' || dataset_id || ' not found' ELSE '' END
           AS error_message
FROM (SELECT dataset_id FROM scanned_datasets
      UNION SELECT dataset_id FROM reports WHERE dataset_id IS NOT NULL) ids
LEFT JOIN scanned_datasets USING (dataset_id)
