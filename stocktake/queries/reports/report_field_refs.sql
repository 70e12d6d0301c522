WITH RECURSIVE nodes AS (
    SELECT report_id, unnest(list_append(json_extract(visual, '$.prototypeQuery.Select[*]'),
                                         json_extract(visual, '$.objects'))) AS node
    FROM layout_containers
    UNION ALL
    SELECT report_id, unnest(list_concat(json_extract(node, '$.*'), json_extract(node, '$.*[*]')))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
), found AS (
    SELECT report_id, node ->> 'Name' AS name,
           CASE WHEN json_exists(node, '$.Column') THEN 'Column' ELSE 'Measure' END AS object_type,
           json_extract(node, '$.' || object_type) AS field
    FROM nodes
    WHERE json_type(field) = 'OBJECT'
)
SELECT report_id, object_type,
       CASE WHEN contains(name, '.') THEN split_part(name, '.', 1)
            ELSE coalesce(field ->> '$.Expression.SourceRef.Entity',
                          field ->> '$.Expression.SourceRef.Source') END AS table_name,
       CASE WHEN contains(name, '.') THEN name[strpos(name, '.') + 1:]
            ELSE nullif(field ->> 'Property', '') END AS field_name,
       count(*) AS mention_count
FROM found
WHERE field_name IS NOT NULL AND length(table_name) > 1
  AND lower(table_name) NOT IN ('subquery', 'temp', 'alias', 'src', 'tgt')
GROUP BY ALL
