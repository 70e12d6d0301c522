SELECT report_id,
       coalesce(list_sort(list(full_reference) FILTER (object_type = 'Table')), []) AS table_names,
       coalesce(list_sort(list(full_reference) FILTER (object_type = 'Column')), [])
           AS column_names,
       coalesce(list_sort(list(full_reference) FILTER (object_type = 'Measure')), [])
           AS measure_names
FROM analysed_reports
LEFT JOIN report_object_usage USING (report_id)
GROUP BY report_id
