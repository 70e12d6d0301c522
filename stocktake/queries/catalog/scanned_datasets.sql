SELECT dataset_id, item_name AS dataset_name, workspace_id, workspace_name
FROM catalog_scope
WHERE item_kind = 'dataset'
