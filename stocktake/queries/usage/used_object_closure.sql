WITH RECURSIVE used AS (
    SELECT object_type, full_name, true AS is_direct FROM usage_seed
    UNION
    SELECT target_type, target, false
    FROM used
    JOIN needs ON source = full_name AND object_type IN ('Column', 'Measure')
)
SELECT object_type, full_name, bool_or(is_direct) AS is_direct FROM used GROUP BY ALL
