SELECT 'workspaces' AS metric, count(*) AS total FROM workspaces
UNION ALL SELECT 'datasets', count(*) FROM scanned_datasets
UNION ALL SELECT 'reports', count(*) FROM analysed_reports
UNION ALL SELECT 'saved_context', count(*) FROM dataset_context
UNION ALL SELECT 'saved_features', count(*) FROM object_features
UNION ALL SELECT 'saved_datasources', count(*) FROM normalized_datasources
UNION ALL SELECT 'saved_relationships', count(*)
          FROM model_relationships JOIN scanned_datasets USING (dataset_id)
UNION ALL SELECT 'saved_dependencies', count(*)
          FROM model_dependencies JOIN scanned_datasets USING (dataset_id)
UNION ALL SELECT 'saved_expressions', count(*)
          FROM model_expressions JOIN scanned_datasets USING (dataset_id)
UNION ALL SELECT unnest(['', 'used_', 'unused_']) || lower(object_type) || 's',
                 unnest([count(is_used), count(*) FILTER (is_used), count(*) FILTER (NOT is_used)])
          FROM (VALUES ('Table'), ('Column'), ('Measure')) kinds(object_type)
          LEFT JOIN object_usage_flags USING (object_type)
          GROUP BY object_type
