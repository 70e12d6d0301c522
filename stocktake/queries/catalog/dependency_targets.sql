SELECT *, string_split(full_name, '''')[2] AS parsed_table,
       trim(string_split(full_name, '''')[3], '[]') AS parsed_field,
       EXISTS (SELECT 1 FROM named_fields f
               WHERE f.dataset_id = t.dataset_id AND f.full_name = t.full_name) AS is_listed
FROM (
    SELECT dataset_id, referenced_full_object_name AS full_name, count(*) AS mention_count
    FROM model_dependencies
    WHERE referenced_object_type IN ('Column', 'Calc Column', 'Measure') AND full_name <> ''
    GROUP BY ALL) t
