SELECT dataset_id, object_type, full_reference AS full_name, true AS by_report
FROM report_object_usage
UNION ALL
SELECT dataset_id, 'Column',
       unnest(['''' || from_table || '''[' || from_column || ']',
               '''' || to_table || '''[' || to_column || ']']), false
FROM model_relationships
SEMI JOIN scanned_datasets USING (dataset_id)
