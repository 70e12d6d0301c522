WITH errors AS (
    SELECT dataset_id, dataset_name, generate_subscripts(scan_errors, 1) - 1 AS error_no,
           unnest(scan_errors) AS error
    FROM datasets
), split AS (
    SELECT *, [regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               FOR line IN string_split(error.error_text, chr(10))] AS lines
    FROM errors
), verdicts AS (
    SELECT *, [CASE WHEN contains(lines[n], 'Caused by') AND lines[n + 1] <> ''
                     AND NOT starts_with(lines[n + 1], 'Technical Details:') THEN lines[n + 1]
                    WHEN contains(lines[n], 'Technical Details:')
                      OR starts_with(lines[n], 'at ') THEN lines[1] END
               FOR n IN generate_series(1, len(lines))] AS found
    FROM split
)
SELECT dataset_id, error_no::INT AS error_no, dataset_name, error.call_name AS call_name,
       coalesce(list_any_value(found), lines[1]) AS brief
FROM verdicts
