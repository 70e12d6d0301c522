WITH checked AS (
    SELECT report_id, count(column_name) AS needed_count,
           coalesce(list(column_name ORDER BY column_name) FILTER (is_missing), []) AS missing_columns,
           count(*) FILTER (is_missing AND NOT is_direct) AS indirect_count
    FROM (SELECT DISTINCT report_id, dataset_id FROM report_object_usage WHERE object_type <> 'Table')
    SEMI JOIN scanned_datasets USING (dataset_id)
    LEFT JOIN report_needs USING (report_id)
    GROUP BY report_id
)
SELECT item_id AS report_id, r.dataset_id,
       CASE WHEN d.dataset_id IS NULL THEN 'no_dataset'
            WHEN needed_count IS NULL THEN 'no_fields'
            WHEN len(missing_columns) > 0 THEN 'blocked'
            ELSE 'ready' END AS status,
       needed_count, missing_columns, indirect_count
FROM catalog_scope r
LEFT JOIN scanned_datasets d ON d.dataset_id = r.dataset_id
LEFT JOIN checked ON checked.report_id = item_id
WHERE item_kind = 'report' AND is_analysed
