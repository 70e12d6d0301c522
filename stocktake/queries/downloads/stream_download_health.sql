SELECT time_bucket(INTERVAL 6 HOUR, fetched_at) AS period_start, count(*) AS attempts,
       count(*) FILTER (http_status = 200) AS succeeded,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS timed_out,
       attempts - succeeded - rate_limited - timed_out AS other_errors
FROM (SELECT DISTINCT download_id, fetched_at, http_status FROM sheet_downloads)
GROUP BY period_start
