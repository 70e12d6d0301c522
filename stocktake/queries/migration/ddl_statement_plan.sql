WITH first_rejected AS (
    SELECT dataset_id, min(statement_no) AS rejected_no
    FROM script_statements s
    WHERE len(string_split(statement_text, '(')) <> len(string_split(statement_text, ')'))
       OR EXISTS (SELECT 1 FROM script_statements earlier
                  WHERE earlier.dataset_id = s.dataset_id AND earlier.statement_no < s.statement_no
                    AND lower(earlier.table_name) = lower(s.table_name))
    GROUP BY dataset_id
)
SELECT dataset_id, statement_no, table_name,
       CASE WHEN rejected_no IS NULL OR statement_no < rejected_no THEN 'executed'
            WHEN statement_no = rejected_no THEN 'rejected'
            ELSE 'skipped' END AS outcome
FROM script_statements
LEFT JOIN first_rejected USING (dataset_id)
