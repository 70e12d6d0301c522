-- The tables (with a null field) and the columns that filters use, with repeats.
WITH tested AS (
    SELECT report_id, unnest(list_concat(
        json_extract(filters, '$[*].expression.Column'),
        json_extract(filters, '$[*].filter.Where[*].Condition.In.Expressions[*].Column'))) AS field
    FROM layout_containers
)
SELECT *
FROM (
    SELECT report_id, field ->> '$.Expression.SourceRef.Entity' AS table_name,
           unnest([NULL, nullif(field ->> 'Property', '')]) AS field_name
    FROM tested
    UNION ALL
    SELECT report_id, unnest(json_extract_string(filters, '$[*].filter.From[*].Entity')), NULL
    FROM layout_containers)
WHERE table_name <> ''
