SELECT report_id, report_name, report_format, r.workspace_id, workspace_name, r.dataset_id,
       CASE WHEN report_format = 'PBIR' AND len(listed_objects) > 0 THEN 'object_list'
            WHEN report_id IN (SELECT report_id FROM layout_containers) THEN 'json_parsing'
            ELSE 'None' END AS extraction_method
FROM reports r
JOIN catalog_scope ON item_kind = 'report' AND item_id = report_id AND is_analysed
