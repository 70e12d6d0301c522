WITH affected AS (
    SELECT dataset_id, target AS full_name, source AS name FROM formula_paths
    UNION SELECT dataset_id, full_name, full_name FROM named_fields
)
SELECT f.dataset_id, f.table_name, field_name, count(DISTINCT name) - 1 AS dependant_count,
       count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (name = full_name) AS direct_report_count
FROM named_fields f
SEMI JOIN scanned_datasets USING (dataset_id)
JOIN affected USING (dataset_id, full_name)
LEFT JOIN report_object_usage u
  ON u.dataset_id = f.dataset_id AND full_reference = name AND u.object_type <> 'Table'
WHERE NOT is_measure
GROUP BY ALL
