SELECT workspace_id, workspace_name, dataset_id, dataset_name, table_name, object_name,
       CASE WHEN is_measure THEN 'measure'
            WHEN lower(column_type) = 'calculated' THEN 'calculated_column'
            ELSE 'column' END AS object_type,
       CASE WHEN is_measure THEN 'Measure' ELSE data_type END AS data_type, is_hidden,
       is_measure OR coalesce(lower(column_type) = 'calculated', false) AS is_calculated,
       coalesce(formula <> '', true) AS has_dax,
       table_measure_count, table_column_count, table_relationship_count, table_is_isolated,
       total_tables AS dataset_total_tables, relationship_health AS dataset_relationship_health,
       usage_efficiency AS dataset_usage_efficiency,
       used_by_measures, used_by_relationships, used_by_dependencies, is_used, usage_score,
       referenced_by_list
FROM (SELECT *, field_name AS object_name FROM named_fields)
JOIN dataset_context USING (dataset_id)
JOIN table_context USING (dataset_id, table_name)
JOIN field_reference_counts USING (dataset_id, table_name, field_name)
JOIN object_usage_flags USING (dataset_id, object_type, table_name, object_name)
