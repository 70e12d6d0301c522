SELECT r.report_id, coalesce(r.report_format, 'Unknown') AS report_format, r.extraction_method,
       r.extraction_method <> 'None' AS extraction_success,
       count(*) FILTER (object_type = 'Table') AS table_count,
       count(*) FILTER (object_type = 'Column') AS column_count,
       count(*) FILTER (object_type = 'Measure') AS measure_count,
       (SELECT count(*) FROM report_visuals v
        WHERE v.report_id = r.report_id AND r.extraction_method = 'json_parsing') AS visuals_count,
       (SELECT count(*) FROM report_filters f
        WHERE f.report_id = r.report_id AND r.extraction_method = 'json_parsing') AS filters_count,
       max(CASE WHEN r.extraction_method <> 'None' THEN ''
                WHEN coalesce(layout_json, '') = '' THEN 'The report has no layout'
                WHEN len(json_keys(CASE WHEN json_valid(layout_json) THEN layout_json END)) > 0
                     THEN 'A config or filter list is not valid JSON'
                ELSE 'The layout is not a JSON object with members' END) AS error_message
FROM analysed_reports r
JOIN reports USING (report_id)
LEFT JOIN report_object_usage USING (report_id)
GROUP BY r.report_id, r.report_format, r.extraction_method
