-- The tables (with a null field) and the fields in the service's listings, with repeats.
WITH entries AS (SELECT report_id, unnest(listed_objects, recursive := true) FROM reports)
SELECT report_id, 'Table' AS object_type, table_name, NULL AS field_name
FROM entries
WHERE table_name IS NOT NULL
UNION ALL
SELECT report_id, object_type, coalesce(table_name, ''), object_name
FROM entries
WHERE object_type IN ('Column', 'Measure') AND object_name IS NOT NULL
