SELECT *
FROM readings_upsert
QUALIFY sheet_date = max(sheet_date) OVER (PARTITION BY city, site, product, tank_number)
