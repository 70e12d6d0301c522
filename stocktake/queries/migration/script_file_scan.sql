SELECT split_part(file_path, '/', 2) AS dataset_id, file_path,
       file_text.regexp_replace('\r\n|\r', chr(10), 'g')
                .regexp_replace('(?m)^```sql[\t-\r\x{85}\pZ]*', '', 'g')
                .regexp_replace('(?m)^```[\t-\r\x{85}\pZ]*$', '', 'g')
                .regexp_replace('^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS script_text
FROM script_files
WHERE dataset_id <> ''
  AND file_path = 'sql_scripts/' || dataset_id || '/' || dataset_id || '_create_tables.sql'
