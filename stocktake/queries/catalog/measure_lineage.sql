SELECT DISTINCT p.dataset_id, source AS measure_name, target AS column_name, hops
FROM formula_paths p
JOIN named_fields m ON m.dataset_id = p.dataset_id AND m.full_name = source AND m.is_measure
JOIN named_fields c ON c.dataset_id = p.dataset_id AND c.full_name = target AND NOT c.is_measure
