-- Every pair of names that formulas link, with the length of the shortest chain.
WITH RECURSIVE edges AS (
    SELECT DISTINCT dataset_id, full_object_name AS source, referenced_full_object_name AS target
    FROM model_dependencies
    WHERE referenced_object_type IN ('Column', 'Calc Column', 'Measure')
      AND full_object_name <> '' AND referenced_full_object_name <> ''
), paths(dataset_id, source, target, hops) USING KEY (dataset_id, source, target) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.dataset_id, p.source, e.target, p.hops + 1
    FROM paths p
    JOIN edges e ON e.dataset_id = p.dataset_id AND e.source = p.target
    ANTI JOIN recurring.paths known
      ON known.dataset_id = p.dataset_id AND known.source = p.source AND known.target = e.target
)
SELECT * FROM paths
