-- Unicode lower-cases a dotted capital I to two characters and a final sigma to its own letter.
SELECT *, count(*) OVER (PARTITION BY dataset_id, table_name, safe_name) AS same_name_count
FROM (
    SELECT dataset_id, table_name, field_name,
           field_name.regexp_replace('^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                     .replace('İ', 'i' || chr(775))
                     .regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g')
                     .lower()
                     .regexp_replace('[^\pL\pN_]+', '_', 'g') AS safe_name
    FROM model_fields
    WHERE NOT is_measure)
