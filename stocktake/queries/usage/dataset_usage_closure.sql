WITH RECURSIVE used(dataset_id, object_type, full_name, hops)
USING KEY (dataset_id, object_type, full_name) AS (
    SELECT DISTINCT dataset_id, object_type, full_name, 0
    FROM direct_uses
    SEMI JOIN scanned_datasets USING (dataset_id)
    UNION ALL
    SELECT DISTINCT u.dataset_id, target_type, target, u.hops + 1
    FROM used u
    JOIN needs n ON n.dataset_id = u.dataset_id AND source = u.full_name
    ANTI JOIN recurring.used known
      ON known.dataset_id = u.dataset_id AND known.object_type = target_type
     AND known.full_name = target
    WHERE u.object_type IN ('Column', 'Measure')
)
SELECT * FROM used
