SELECT datasource_type, server_name, source_name,
       count(DISTINCT s.dataset_id) AS dataset_count,
       count(DISTINCT s.workspace_id) AS workspace_count,
       count(DISTINCT item_id) AS report_count
FROM normalized_datasources s
LEFT JOIN catalog_scope r ON r.dataset_id = s.dataset_id AND item_kind = 'report'
WHERE has_datasource AND coalesce(server_name, source_name) IS NOT NULL
GROUP BY ALL
