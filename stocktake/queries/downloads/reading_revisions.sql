SELECT later.download_id, older.site, older.product, older.tank_number, older.sheet_date,
       older.city, older.download_id AS previous_download_id,
       CASE WHEN newer.reading IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       older.reading AS old_reading, newer.reading AS new_reading
FROM observations older
JOIN readable_downloads later ON later.city = older.city AND later.place = older.place + 1
LEFT JOIN observations newer
  ON newer.download_id = later.download_id AND newer.site = older.site
 AND newer.product = older.product AND newer.tank_number = older.tank_number
 AND newer.sheet_date = older.sheet_date
WHERE newer.reading IS DISTINCT FROM older.reading
