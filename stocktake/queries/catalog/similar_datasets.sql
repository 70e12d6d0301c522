WITH sets AS (
    SELECT dataset_id, table_name, field_name, count(*) OVER (PARTITION BY dataset_id) AS size
    FROM model_fields
    SEMI JOIN scanned_datasets USING (dataset_id)
)
SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, count(*) AS shared_fields,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a
JOIN sets b USING (table_name, field_name)
WHERE a.dataset_id < b.dataset_id
GROUP BY a.dataset_id, b.dataset_id, a.size, b.size
HAVING similarity >= 0.8
