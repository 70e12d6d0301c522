SELECT report_id, table_name, bool_or(in_from) AS in_from, bool_or(NOT in_from) AS in_projection
FROM (
    SELECT report_id, true AS in_from,
           unnest(json_extract_string(visual, '$.prototypeQuery.From[*].Entity')) AS table_name
    FROM layout_containers
    UNION ALL
    SELECT report_id, false,
           unnest([split_part(ref, '.', 1) FOR ref IN projection_refs IF contains(ref, '.')])
    FROM report_visuals)
WHERE length(table_name) > 1
  AND lower(table_name) NOT IN ('subquery', 'temp', 'alias', 'src', 'tgt')
GROUP BY ALL
