WITH figures(output_name, sheet, site, product, record, sheet_date, amount) AS (
    SELECT 'fuel_readings', city, site, product, col_idx, sheet_date, reading FROM tank_readings
    UNION ALL
    SELECT 'fuel_loads', city, site, product, col_idx, sheet_date, load_total FROM fuel_loads
    UNION ALL
    SELECT 'tank_sizes', city, site, product, tank_number, NULL, tank_size FROM tank_sizes
    UNION ALL
    SELECT 'inv_settings', city, site, product, tank_number, NULL, desired_level
    FROM inventory_settings
    UNION ALL
    SELECT 'three_week_avg', city, site, product, col_idx, sheet_date, three_week_avg
    FROM three_week_averages
    UNION ALL
    SELECT 'two_month_avg', city, site, product, col_idx, sheet_date, two_month_avg
    FROM two_month_averages
)
SELECT output_name, city, count(DISTINCT (site, product, record)) AS record_count,
       min(sheet_date) AS first_date, max(sheet_date) AS last_date,
       count(amount) AS value_count, sum(amount) AS value_sum
FROM figures
JOIN readable_downloads USING (sheet)
WHERE is_newest
GROUP BY ALL
