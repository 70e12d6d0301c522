SELECT dataset_id, table_name, dataset_name, workspace_id, workspace_name,
       avg(f.usage_score) AS usage_score, sum(used_by_dependencies)::BIGINT AS dependencies,
       table_measure_count, table_column_count, table_relationship_count, table_is_isolated,
       avg(f.usage_score) > 0 AS is_used
FROM field_reference_counts f
JOIN table_context USING (dataset_id, table_name)
JOIN scanned_datasets USING (dataset_id)
GROUP BY ALL
