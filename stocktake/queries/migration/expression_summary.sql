WITH scanned AS (SELECT * FROM model_expressions JOIN scanned_datasets USING (dataset_id))
SELECT dataset_id, dataset_name, workspace_name, count(*) AS expression_rows,
       count(m_code) AS total_expressions, list_sort(list(DISTINCT table_name)) AS table_names,
       count(DISTINCT table_name) AS unique_tables, count(*) OVER () AS all_datasets,
       (SELECT count(DISTINCT table_name) FROM scanned) AS all_table_names
FROM scanned
GROUP BY dataset_id, dataset_name, workspace_name
