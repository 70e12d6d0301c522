SELECT report_id, section_no, visual_no, section_name, visual_name,
       coalesce(visual ->> 'visualType', 'unknown') AS visual_type,
       [ref FOR ref IN json_extract_string(visual, '$.projections.*[*].queryRef') IF ref <> '']
           AS projection_refs,
       coalesce(len(json_keys(visual, '$.prototypeQuery')) > 0, false) AS has_prototype_query
FROM layout_containers
WHERE len(json_keys(visual)) > 0
