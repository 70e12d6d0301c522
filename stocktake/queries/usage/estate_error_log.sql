SELECT 'dataset' AS item_kind, dataset_id AS item_id, dataset_name AS item_name, call_name AS step,
       brief AS message
FROM scan_error_briefs
SEMI JOIN scanned_datasets USING (dataset_id)
UNION ALL
SELECT 'report', report_id, report_name, 'layout', error_message
FROM report_metadata
JOIN reports USING (report_id)
WHERE NOT extraction_success
