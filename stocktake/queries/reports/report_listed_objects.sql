SELECT report_id, object_type,
       coalesce('''' || table_name || '''[' || field_name || ']', table_name) AS full_reference,
       count(*) AS mention_count
FROM listing_objects
GROUP BY ALL
