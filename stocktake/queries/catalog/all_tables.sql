-- The tables that are listed or that a relationship names.
SELECT dataset_id, table_name FROM model_tables
UNION SELECT dataset_id, unnest([from_table, to_table]) FROM model_relationships
