SELECT dataset_id, column_name, count(*) AS blocked_reports,
       count(*) FILTER (is_direct) AS naming_reports, count(*) FILTER (missing = 1) AS freed_reports
FROM (SELECT *, count(*) OVER (PARTITION BY report_id) AS missing FROM report_needs WHERE is_missing)
GROUP BY ALL
