WITH items(call_name, scope_id) AS (
  SELECT 'workspaces', '' FROM workspaces
  UNION ALL SELECT 'datasets', workspace_id FROM datasets
  UNION ALL SELECT 'reports', workspace_id FROM reports
  UNION ALL SELECT 'tables', dataset_id FROM model_tables
  UNION ALL SELECT if(is_measure, 'measures', 'columns'), dataset_id FROM model_fields
  UNION ALL SELECT 'relationships', dataset_id FROM model_relationships
  UNION ALL SELECT 'dependencies', dataset_id FROM model_dependencies
  UNION ALL SELECT 'expressions', dataset_id FROM model_expressions
  UNION ALL SELECT 'datasources', dataset_id FROM datasets WHERE datasource_json NOT IN ('', '[]')),
calls(call_name, scope_id, workspace_id, errors) AS (
  SELECT called, dataset_id, d.workspace_id, [e FOR e IN scan_errors IF e.call_name = called]
  FROM scanned_datasets JOIN datasets d USING (dataset_id),
       unnest(['tables', 'columns', 'measures', 'relationships', 'dependencies', 'expressions', 'datasources']) t(called)
  UNION ALL SELECT unnest(['datasets', 'reports']), workspace_id, workspace_id, NULL
            FROM workspaces WHERE workspace_type IS DISTINCT FROM 'AdminInsights'
  UNION ALL SELECT 'workspaces', '', NULL, NULL)
SELECT call_name, scope_id, workspace_id, coalesce(len(errors) > 0, false) AS failed, errors[1].error_text AS error_text,
       if(failed, 0, (SELECT count(*) FROM items i WHERE i.call_name = c.call_name AND i.scope_id = c.scope_id)) AS item_count
FROM calls c
