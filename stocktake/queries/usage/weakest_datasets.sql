SELECT workspace_id,
       row_number() OVER (workspace ORDER BY optimization_score, dataset_id)::INT AS score_rank,
       dataset_id, optimization_score,
       unused_tables + unused_columns + unused_measures AS unused_objects,
       count(*) OVER workspace AS workspace_datasets,
       avg(optimization_score) OVER workspace AS workspace_mean_score
FROM dataset_context
WINDOW workspace AS (PARTITION BY workspace_id)
QUALIFY score_rank <= 3
