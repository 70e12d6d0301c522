WITH places AS (SELECT dataset_id, table_name, column_name, min(column_no) AS place
                FROM staging_columns GROUP BY ALL),
ends AS (SELECT r.*, f.place AS from_place, t.place AS to_place
         FROM model_relationships r
         JOIN places f ON (f.dataset_id, f.table_name, f.column_name) = (r.dataset_id, from_table, from_column)
         JOIN places t ON (t.dataset_id, t.table_name, t.column_name) = (r.dataset_id, to_table, to_column)),
referring AS (SELECT relationship_id, nullif(cells[from_place + 1], '') AS value
              FROM ends e JOIN staging_rows s ON s.dataset_id = e.dataset_id AND s.table_name = from_table),
looked_up AS (SELECT relationship_id, cells[to_place + 1] AS value, count(*) AS holders
              FROM ends e JOIN staging_rows s ON s.dataset_id = e.dataset_id AND s.table_name = to_table
              WHERE value <> '' GROUP BY ALL),
orphans AS (SELECT * FROM referring ANTI JOIN looked_up USING (relationship_id, value) WHERE value IS NOT NULL),
counted AS (
  SELECT relationship_id,
         (SELECT count(*) FROM referring x WHERE x.relationship_id = e.relationship_id) AS from_rows,
         (SELECT count(*) FROM referring x WHERE x.relationship_id = e.relationship_id AND value IS NULL) AS blank_rows,
         (SELECT count(*) FROM orphans x WHERE x.relationship_id = e.relationship_id) AS orphan_rows,
         (SELECT count(DISTINCT value) FROM orphans x WHERE x.relationship_id = e.relationship_id) AS orphan_keys,
         (SELECT count(*) FROM looked_up x WHERE x.relationship_id = e.relationship_id AND holders > 1) AS duplicate_keys
  FROM ends e)
SELECT relationship_id, dataset_id,
       CASE WHEN from_rows IS NULL THEN 'not_staged' WHEN orphan_rows + duplicate_keys > 0 THEN 'broken' ELSE 'sound' END AS status,
       from_rows, blank_rows, orphan_rows, orphan_keys, duplicate_keys
FROM model_relationships LEFT JOIN counted USING (relationship_id)
