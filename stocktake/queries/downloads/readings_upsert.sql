SELECT city, site, product, tank_number, sheet_date, reading, download_id
FROM observations
QUALIFY place = max(place) OVER (PARTITION BY city, site, product, tank_number, sheet_date)
