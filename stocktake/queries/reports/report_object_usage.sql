WITH found(extraction_method, report_id, object_type, source_table, field_name) AS (
    SELECT 'object_list', * FROM listing_objects
    UNION SELECT 'json_parsing', report_id, 'Table', table_name, NULL FROM report_query_tables
    UNION SELECT 'json_parsing', report_id, 'Table', table_name, NULL FROM report_field_refs
    UNION SELECT 'json_parsing', * EXCLUDE (mention_count) FROM report_field_refs
    UNION SELECT 'json_parsing', report_id, if(field_name IS NULL, 'Table', 'Column'), table_name,
                 field_name
          FROM filter_objects
)
SELECT DISTINCT ON (report_id, object_type, full_reference) report_id, object_type,
       coalesce('''' || source_table || '''[' || field_name || ']', source_table) AS full_reference,
       CASE WHEN object_type <> 'Table' THEN source_table END AS table_name,
       coalesce(field_name, source_table) AS object_name,
       extraction_method, report_name, workspace_id, workspace_name, dataset_id
FROM found
JOIN analysed_reports USING (report_id, extraction_method)
ORDER BY source_table
