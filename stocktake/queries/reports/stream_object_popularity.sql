SELECT dataset_id, object_type, full_reference, count(DISTINCT report_id) AS report_count
FROM report_object_usage
WHERE dataset_id IS NOT NULL
GROUP BY ALL
