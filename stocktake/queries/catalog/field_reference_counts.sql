WITH counted AS (
    SELECT f.dataset_id, table_name, field_name, is_measure,
           count(*) FILTER (d.object_type = 'Measure') AS m, count(d.dataset_id) AS d,
           (SELECT count(*) FROM model_relationships r
            WHERE r.dataset_id = f.dataset_id AND NOT is_measure
              AND (from_table = table_name AND from_column = field_name
                   OR to_table = table_name AND to_column = field_name)) AS r,
           list_sort(list_distinct(list(object_name))) AS referenced_by_list
    FROM named_fields f
    SEMI JOIN scanned_datasets USING (dataset_id)
    LEFT JOIN model_dependencies d
      ON d.dataset_id = f.dataset_id AND referenced_full_object_name = full_name
    GROUP BY f.dataset_id, table_name, field_name, is_measure
)
SELECT dataset_id, table_name, field_name, m AS used_by_measures, r AS used_by_relationships,
       d AS used_by_dependencies, referenced_by_list,
       round(least(CASE WHEN is_measure THEN (m + d) / 6 ELSE (2 * m + 2 * r + d) / 25 END, 1), 3)
           AS usage_score
FROM counted
