-- A chain with as many steps as its dataset has tables must have passed through a cycle.
WITH RECURSIVE chains AS (
    SELECT *, table_name AS needed, 0 AS steps, count(*) OVER (PARTITION BY dataset_id) AS longest
    FROM all_tables
    UNION
    SELECT dataset_id, table_name, to_table, steps + 1, longest
    FROM chains
    JOIN model_relationships USING (dataset_id)
    WHERE from_table = needed AND from_table <> to_table AND steps < longest
)
SELECT dataset_id, table_name, nullif(max(steps), longest)::INT AS load_level,
       max(steps) = longest AS is_blocked
FROM chains
GROUP BY dataset_id, table_name, longest
