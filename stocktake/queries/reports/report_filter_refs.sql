SELECT DISTINCT report_id,
       CASE WHEN field_name IS NULL THEN 'Table' ELSE 'Column' END AS object_type,
       coalesce('''' || table_name || '''[' || field_name || ']', table_name) AS full_reference
FROM filter_objects
