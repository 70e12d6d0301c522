SELECT report_id, section_no, visual_no, one.key::INT AS filter_no,
       CASE WHEN visual_no = -1 THEN 'section' ELSE 'visual' END AS filter_type,
       CASE WHEN visual_no = -1 THEN section_name ELSE section_name || '->' || visual_name END
           AS filter_context,
       coalesce(one.value ->> 'name', 'Filter_' || one.key) AS filter_name,
       coalesce(len(json_keys(one.value, '$.expression')) > 0, false) AS has_expression,
       coalesce(len(json_keys(one.value, '$.filter')) > 0, false) AS has_filter_def
FROM layout_containers, json_each(filters) one
