SELECT city, count(*) AS attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_attempts,
       count(*) FILTER (http_status = 200 AND sheet IS NULL) AS malformed,
       max(download_id) FILTER (is_newest) AS chosen_download_id,
       coalesce(max(sites) FILTER (is_newest), 0) AS site_count,
       coalesce(max(dates) FILTER (is_newest), 0) AS date_columns,
       CASE WHEN chosen_download_id IS NULL THEN 'unreadable'
            WHEN site_count = 0 THEN 'no_sites'
            ELSE 'ready' END AS outcome
FROM (SELECT DISTINCT download_id, city, http_status FROM sheet_downloads)
LEFT JOIN readable_downloads USING (download_id, city)
LEFT JOIN (SELECT city AS sheet, count(*) AS sites FROM sheet_sites GROUP BY ALL) USING (sheet)
LEFT JOIN (SELECT city AS sheet, count(*) AS dates FROM sheet_date_axis GROUP BY ALL) USING (sheet)
GROUP BY city
