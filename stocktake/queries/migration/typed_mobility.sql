-- The staging table with its date and its percentages converted.
SELECT COLUMNS('region|metro_area|place_id'),
       CASE WHEN regexp_full_match(report_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
             AND NOT starts_with(trim(report_date), '0000')
            THEN TRY_CAST(report_date AS DATE) END AS report_date,
       CASE WHEN regexp_full_match(COLUMNS('.*_pct'), ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(COLUMNS('.*_pct') AS BIGINT) END AS "\0"
FROM stg_mobility
