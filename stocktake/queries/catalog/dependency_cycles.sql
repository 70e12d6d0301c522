SELECT there.dataset_id, there.source AS full_name, min(there.target) AS cycle_name,
       count(*) AS cycle_size
FROM formula_paths there
JOIN formula_paths back
  ON back.dataset_id = there.dataset_id
 AND back.source = there.target AND back.target = there.source
GROUP BY ALL
