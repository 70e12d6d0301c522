-- The visual containers of readable layouts; number -1 of each page holds the page's filters.
WITH layouts AS (
    SELECT report_id, CASE WHEN json_valid(layout_json) THEN layout_json END::JSON AS layout
    FROM reports
), pages AS (
    SELECT report_id, page.key::INT AS section_no, page.value AS page
    FROM layouts, json_each(layout, '$.sections') page
), containers AS (
    SELECT pages.*, -1 AS visual_no, NULL AS config, page ->> 'filters' AS filters FROM pages
    UNION ALL
    SELECT pages.*, one.key::INT, one.value ->> 'config', one.value ->> 'filters'
    FROM pages, json_each(page, '$.visualContainers') one
), decoded AS (
    SELECT report_id, section_no, visual_no,
           coalesce(page ->> 'displayName', 'Section_' || section_no) AS section_name,
           CASE WHEN json_valid(config) THEN config END::JSON AS config,
           CASE WHEN json_valid(filters) THEN filters END::JSON AS filters
    FROM containers
)
SELECT report_id, decoded.* EXCLUDE (report_id),
       coalesce(config ->> 'name', 'Visual_' || visual_no) AS visual_name,
       json_extract(config, '$.singleVisual') AS visual
FROM layouts
LEFT JOIN decoded USING (report_id)
WHERE len(json_keys(layout)) > 0
  AND report_id NOT IN (
      SELECT report_id FROM containers WHERE NOT json_valid(config) OR NOT json_valid(filters))
