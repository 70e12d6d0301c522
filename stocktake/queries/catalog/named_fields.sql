SELECT *, '''' || table_name || '''[' || field_name || ']' AS full_name,
       CASE WHEN is_measure THEN 'Measure' ELSE 'Column' END AS object_type
FROM model_fields
