WITH types AS (
    SELECT sql_type, regexp_extract(upper(replace(sql_type, ' ', '')),
               '^(\w+)(?:\(([0-9]{1,4}|MAX)(?:,([0-9]{1,2}))?\))?$', ['name', 'size', 'scale']) AS t
    FROM (SELECT DISTINCT unnest([spec_type, script_type]) AS sql_type FROM script_spec_drift)
), capacities AS (
    SELECT sql_type,
           CASE t.name WHEN 'TINYINT' THEN 3 WHEN 'SMALLINT' THEN 5
                       WHEN 'INT' THEN 10 WHEN 'BIGINT' THEN 19 END AS digits,
           CASE WHEN digits > 0 THEN 'integer'
                WHEN t.name IN ('NUMERIC', 'DECIMAL') THEN 'decimal' ELSE t.name END AS kin,
           coalesce(TRY_CAST(t.scale AS INT), 0) AS fraction,
           coalesce(digits, TRY_CAST(replace(t.size, 'MAX', '99999') AS INT) - fraction) AS whole
    FROM types
), creations AS (
    SELECT dataset_id, table_name,
           regexp_matches(statement_text, '(?i)^CREATE\s+TABLE\s*(\[[^\]]+\]\s*|\w+\s+)\(')
               AS is_plain
    FROM script_statements
), differences AS (
    SELECT d.*, '[' || replace(table_name, ']', ']]') || ']' AS target,
           concat_ws(' ', '[' || replace(column_name, ']', ']]') || ']', spec_type) AS defined,
           EXISTS (FROM creations s WHERE is_plain
                   AND s.dataset_id = d.dataset_id AND s.table_name = d.table_name) AS is_created,
           (a.kin = b.kin OR (a.kin = 'integer' AND b.kin = 'decimal'))
               AND b.whole >= a.whole AND b.fraction >= a.fraction AS is_wider
    FROM script_spec_drift d
    LEFT JOIN capacities a ON a.sql_type = script_type
    LEFT JOIN capacities b ON b.sql_type = spec_type
    WHERE drift <> 'extra' OR column_name <> 'PlaceholderColumn'
), steps AS (
    SELECT dataset_id, table_name, column_name,
           CASE drift WHEN 'missing' THEN 'add_column'
                      WHEN 'type' THEN 'change_type' ELSE 'drop_column' END AS action,
           drift = 'missing' OR is_wider IS TRUE AS is_safe,
           format('ALTER TABLE {} {} {};', target,
                  CASE drift WHEN 'missing' THEN 'ADD'
                             WHEN 'type' THEN 'ALTER COLUMN' ELSE 'DROP COLUMN' END,
                  defined) AS statement_text
    FROM differences
    WHERE is_created
    UNION ALL
    SELECT dataset_id, table_name, NULL, 'create_table',
           dataset_id NOT IN (SELECT dataset_id FROM creations WHERE NOT is_plain),
           format('CREATE TABLE {} ({});', target, string_agg(defined, ', ' ORDER BY column_name))
    FROM differences
    WHERE NOT is_created
    GROUP BY dataset_id, table_name, target
    HAVING bool_and(drift = 'missing')
)
SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY table_name, column_name)
              AS statement_no
FROM steps
