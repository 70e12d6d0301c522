SELECT ['site', 'city', NULL, 'all'][grouping(city, site) + 1] AS total_level, city, site, fuel,
       date_trunc('month', sheet_date)::DATE AS month_start,
       sum(delivered) AS delivered, sum(sold) AS sold,
       count(DISTINCT (city, site)) AS site_count, count(*) AS site_days
FROM daily_fuel_ledger
GROUP BY fuel, month_start, ROLLUP (city, site)
