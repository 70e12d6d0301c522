-- Each score is one fraction of whole numbers, so that ties are rounded from their exact value.
WITH objects AS (
    SELECT dataset_id,
           count(*) FILTER (object_type = 'Table') AS t,
           count(*) FILTER (object_type = 'Column') AS c,
           count(*) FILTER (object_type = 'Measure') AS m,
           count(*) FILTER (object_type = 'Table' AND NOT is_used) AS u,
           count(*) FILTER (object_type = 'Column' AND NOT is_used) AS v,
           count(*) FILTER (object_type = 'Measure' AND NOT is_used) AS unused_measures,
           greatest(t, 1) AS d, greatest(c, 1) AS e
    FROM scanned_datasets
    LEFT JOIN object_usage_flags USING (dataset_id)
    GROUP BY dataset_id
), links AS (
    SELECT dataset_id, count(relationship_id) AS r,
           count(*) FILTER (from_table = to_table) AS circular_chains,
           len(list_distinct(list(from_table) || list(to_table))) AS k
    FROM scanned_datasets
    LEFT JOIN model_relationships USING (dataset_id)
    GROUP BY dataset_id
)
SELECT s.*, datasource_json, t AS total_tables, c AS total_columns, m AS total_measures,
       r AS total_relationships,
       (SELECT count(*) FROM catalog_scope item
        WHERE item_kind = 'report' AND item.dataset_id = s.dataset_id) AS report_count,
       0::BIGINT AS dataflow_count, k AS connected_tables, t - k AS isolated_tables,
       u AS unused_tables, v AS unused_columns, unused_measures, circular_chains,
       CASE WHEN t = 0 THEN 0 ELSE round(1000 * k / t) / 1000 END AS relationship_health,
       round(1000 * (e - v) / e) / 1000 AS usage_efficiency,
       least(round(100 * (r + m) / d) / 1000, 1) AS model_complexity,
       round(100 * (30 * k * sign(t) * e + 40 * (e - v) * d + 20 * k * e + 10 * (d - u) * e)
             / (d * e)) / 100 AS optimization_score
FROM scanned_datasets s
JOIN datasets USING (dataset_id)
JOIN objects USING (dataset_id)
JOIN links USING (dataset_id)
