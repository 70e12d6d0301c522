-- What becomes used when the field `source` is.
SELECT dataset_id, full_object_name AS source, referenced_object_type AS target_type,
       CASE WHEN target_type = 'Table' THEN referenced_table
            WHEN target_type IN ('Column', 'Measure') THEN referenced_full_object_name END AS target
FROM model_dependencies
SEMI JOIN scanned_datasets USING (dataset_id)
WHERE target <> ''
