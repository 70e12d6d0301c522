SELECT dataset_id, min(dataset_id) OVER same_fields AS original_id,
       count(*) OVER same_fields AS copies, len(fields) AS field_count
FROM (
    SELECT dataset_id, list_sort(list([table_name, field_name])) AS fields
    FROM model_fields
    SEMI JOIN scanned_datasets USING (dataset_id)
    GROUP BY dataset_id)
WINDOW same_fields AS (PARTITION BY fields)
QUALIFY copies > 1
