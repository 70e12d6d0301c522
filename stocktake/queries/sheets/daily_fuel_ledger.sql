WITH figures AS (
    SELECT 'stock' AS measure, city, site, product, col_idx, sheet_date, reading AS amount
    FROM tank_readings
    UNION ALL
    SELECT 'delivered', city, site, product, col_idx, sheet_date, load_total FROM fuel_loads
    UNION ALL
    SELECT 'sold', city, site, product, col_idx, sheet_date, sales_actual FROM actual_sales
), measures AS (
    SELECT measure, city, site, fuel, sheet_date,
           coalesce(max(amount) FILTER (is_total), sum(amount)) AS amount
    FROM figures
    JOIN (SELECT city, max(col_idx) AS col_idx FROM sheet_date_axis GROUP BY city, sheet_date)
         USING (city, col_idx)
    JOIN (SELECT DISTINCT product, fuel, is_total FROM sheet_labels) USING (product)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT city, site, fuel, sheet_date,
       max(amount) FILTER (measure = 'stock') AS stock,
       max(amount) FILTER (measure = 'delivered') AS delivered,
       max(amount) FILTER (measure = 'sold') AS sold
FROM measures
GROUP BY ALL
