SELECT *, count(*) FILTER (status = 'failed') OVER (
              ORDER BY dataset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS reached
FROM (
    SELECT dataset_id,
           CASE WHEN count(file_path) = 0 THEN 'missing'
                WHEN count(statement_no) = 0 THEN 'empty'
                WHEN bool_or(outcome = 'rejected') THEN 'failed'
                ELSE 'success' END AS status,
           count(statement_no) AS total_statements,
           count(*) FILTER (outcome = 'executed') AS executed,
           min(statement_no) FILTER (outcome = 'rejected') AS failed_statement_no,
           min(log_name) FILTER (outcome = 'rejected') AS failed_name,
           min(snippet) FILTER (outcome = 'rejected') AS failed_snippet
    FROM datasets
    FULL JOIN script_file_scan USING (dataset_id)
    LEFT JOIN script_statements USING (dataset_id)
    LEFT JOIN ddl_statement_plan USING (dataset_id, statement_no)
    GROUP BY dataset_id)
