WITH RECURSIVE joined AS (
    SELECT *, table_name AS other FROM all_tables
    UNION
    SELECT dataset_id, table_name, CASE WHEN other = from_table THEN to_table ELSE from_table END
    FROM joined
    JOIN model_relationships USING (dataset_id)
    WHERE other IN (from_table, to_table)
)
SELECT dataset_id, table_name, min(other) AS island_name, count(*) AS island_size
FROM joined
GROUP BY ALL
