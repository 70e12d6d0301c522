SELECT lower(table_name) AS table_key, count(DISTINCT dataset_id) AS dataset_count,
       count(*) AS statement_count, list_sort(list(DISTINCT table_name)) AS spellings,
       min(dataset_id) AS first_dataset_id
FROM script_statements
GROUP BY table_key
HAVING dataset_count >= 2
