SELECT step_name, count(*) AS call_count, count(DISTINCT expression_no) AS expression_count,
       count(DISTINCT dataset_id) AS dataset_count,
       step_name IN ('SelectColumns', 'SelectRows', 'ReplaceValue', 'AddColumn', 'RenameColumns',
                     'TransformColumnTypes') AS has_sql_rule
FROM (
    SELECT dataset_id, row_number() OVER () AS expression_no,
           unnest(regexp_extract_all(m_code, 'Table\.([A-Za-z]+) *\(', 1)) AS step_name
    FROM model_expressions)
GROUP BY step_name
