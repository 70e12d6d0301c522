WITH staged AS (
    SELECT dataset_id, table_name, column_no, cells[column_no + 1] AS value, count(*) AS n
    FROM staging_columns
    JOIN staging_rows USING (dataset_id, table_name)
    WHERE column_no >= 0 AND trim(value, ' ') <> ''
    GROUP BY ALL
), tested AS (
    SELECT *, trim(value, ' ') AS bare,
           regexp_replace(replace(value, ',', ''),
                          '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS digits,
           regexp_matches(bare, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(bare, '0000')
               AND TRY_CAST(bare[:10] AS DATE) IS NOT NULL AS has_date,
           regexp_matches(bare, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') AS has_clock
    FROM staged
), profiles AS (
    SELECT dataset_id, table_name, column_no, sum(n)::BIGINT AS filled, count(*) AS distinct_count,
           max(length(value))::INT AS max_length,
           first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count,
           CASE WHEN bool_and(regexp_full_match(bare, '[+-]?[0-9]+')
                              AND TRY_CAST(bare AS BIGINT) IS NOT NULL) THEN 'BIGINT'
                WHEN bool_and(regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND coalesce(isfinite(TRY_CAST(digits AS DOUBLE)), false)) THEN 'FLOAT'
                WHEN bool_and(has_date AND length(bare) = 10) THEN 'DATE'
                WHEN bool_and(has_date AND (length(bare) = 10
                              OR length(bare) = 19 AND bare[11] = ' ' AND has_clock)) THEN 'DATETIME2'
                WHEN bool_and(has_clock AND length(bare) = 8) THEN 'TIME'
                WHEN bool_and(lower(bare) IN ('0', '1', 'true', 'false')) THEN 'BIT'
                WHEN bool_and(regexp_full_match(lower(bare), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
                     THEN 'UNIQUEIDENTIFIER'
                WHEN max_length <= 255 THEN 'VARCHAR(255)'
                WHEN max_length <= 8000 THEN 'VARCHAR(8000)'
                ELSE 'VARCHAR(MAX)' END AS fitting_type
    FROM tested
    GROUP BY dataset_id, table_name, column_no
)
SELECT dataset_id, table_name, column_no, column_name, coalesce(size, 0) AS row_count,
       row_count - coalesce(filled, 0) AS blank_count, coalesce(distinct_count, 0) AS distinct_count,
       max_length, top_value, coalesce(top_count, 0) AS top_count, fitting_type
FROM staging_columns
LEFT JOIN (SELECT dataset_id, table_name, count(*) AS size FROM staging_rows GROUP BY ALL)
          USING (dataset_id, table_name)
LEFT JOIN profiles USING (dataset_id, table_name, column_no)
