-- Every stored column that a report reaches, by name or through the formulas of its dataset.
WITH shown AS (
    SELECT report_id, dataset_id, full_reference AS source
    FROM report_object_usage
    WHERE object_type <> 'Table'
), reached AS (
    SELECT report_id, dataset_id, source AS column_name, true AS is_direct FROM shown
    UNION ALL
    SELECT report_id, dataset_id, target, false FROM shown JOIN formula_paths USING (dataset_id, source)
), stored AS (
    SELECT dataset_id, '''' || table_name || '''[' || object_name || ']' AS column_name
    FROM object_features
    WHERE object_type = 'column'
), kept AS (
    SELECT dataset_id, '''' || table_name || '''[' || column_name || ']' AS column_name, 1 AS mark
    FROM migration_columns
)
SELECT report_id, dataset_id, column_name, bool_or(is_direct) AS is_direct,
       count(mark) = 0 AS is_missing
FROM reached
SEMI JOIN stored USING (dataset_id, column_name)
LEFT JOIN kept USING (dataset_id, column_name)
GROUP BY ALL
