SELECT item_kind, item_id, item_name, workspace_id, workspace_name, dataset_id, is_analysed
FROM (
    SELECT 'dataset' AS item_kind, dataset_id AS item_id, dataset_name AS item_name, workspace_id,
           dataset_id, true AS is_analysed
    FROM datasets
    UNION ALL
    SELECT 'report', report_id, report_name, workspace_id, dataset_id,
           coalesce(report_type = 'PowerBIReport', false)
    FROM reports)
JOIN workspaces USING (workspace_id)
WHERE coalesce(workspace_type, '') <> 'AdminInsights'
