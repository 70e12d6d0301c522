WITH kept AS (
    SELECT dataset_id, {
        table_name: table_name,
        column_names: ARRAY(SELECT column_name FROM migration_columns c
                            WHERE c.dataset_id = t.dataset_id AND c.table_name = t.table_name
                            ORDER BY 1),
        relationships_from: ARRAY(SELECT relationship_id FROM model_relationships r
                                  WHERE r.dataset_id = t.dataset_id AND from_table = t.table_name
                                  ORDER BY 1),
        relationships_to: ARRAY(SELECT relationship_id FROM model_relationships r
                                WHERE r.dataset_id = t.dataset_id AND to_table = t.table_name
                                ORDER BY 1),
        measures_count: table_measure_count,
        relationships_count: table_relationship_count,
        dependencies_count: dependencies} AS spec
    FROM table_usage_rollup t
    WHERE is_used
)
SELECT s.*,
       ARRAY(SELECT spec FROM kept WHERE kept.dataset_id = s.dataset_id ORDER BY 1) AS spec_tables,
       ARRAY(SELECT table_name FROM table_usage_rollup t
             WHERE t.dataset_id = s.dataset_id AND NOT is_used ORDER BY 1) AS excluded_tables,
       (SELECT count(*) FROM object_features f WHERE f.dataset_id = s.dataset_id
           AND object_type = 'column' AND NOT is_used) AS excluded_columns_count,
       0::BIGINT AS excluded_measures_count,
       (SELECT count(*) FROM model_relationships r WHERE r.dataset_id = s.dataset_id)
           AS total_relationships
FROM scanned_datasets s
