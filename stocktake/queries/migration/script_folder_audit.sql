WITH files AS (
    SELECT split_part(file_path, '/', 2) AS dataset_id, strlen(file_text) AS size,
           CASE WHEN file_path = format('sql_scripts/{0}/{0}_create_tables.sql', dataset_id)
                THEN 'table'
                WHEN regexp_full_match(file_path, 'sql_scripts/[^/]+/m_to_sql/[^/]+\.sql')
                THEN 'load'
                ELSE 'other' END AS kind
    FROM script_files
    WHERE regexp_matches(file_path, '^sql_scripts/[^/]+/'))
SELECT dataset_id,
       count(datasets.dataset_id) > 0 AS is_listed,
       CASE sign(max(size) FILTER (kind = 'table'))
            WHEN 1 THEN 'present' WHEN 0 THEN 'empty' ELSE 'missing' END AS table_script,
       count(*) FILTER (kind = 'load') AS load_scripts,
       count(*) FILTER (kind = 'other') AS other_files,
       coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM files FULL JOIN datasets USING (dataset_id)
GROUP BY ALL
