WITH stated AS (
    SELECT d.*, site, product, tank_number, tank_size,
           place - row_number() OVER (PARTITION BY d.city, site, product, tank_number, tank_size
                                      ORDER BY place) AS run
    FROM tank_sizes s
    JOIN readable_downloads d ON d.sheet = s.city
), runs AS (
    SELECT city, site, product, tank_number, arg_min(download_id, place) AS from_download_id,
           tank_size, min(fetched_at) AS valid_from, max(place) + 1 AS place
    FROM stated
    GROUP BY city, site, product, tank_number, tank_size, run
)
SELECT runs.* EXCLUDE (place), download_id AS to_download_id, fetched_at AS valid_to,
       download_id IS NULL AS is_current
FROM runs
LEFT JOIN readable_downloads USING (city, place)
