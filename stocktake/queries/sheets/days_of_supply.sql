WITH latest AS (
    SELECT city, site, fuel, max(sheet_date) AS stock_date, arg_max(stock, sheet_date) AS stock
    FROM daily_fuel_ledger
    WHERE stock IS NOT NULL
    GROUP BY ALL
)
SELECT l.*, count(d.sold) AS sales_days, avg(d.sold) AS daily_rate,
       CASE WHEN daily_rate > 0 THEN l.stock / daily_rate END AS days_left
FROM latest l
LEFT JOIN daily_fuel_ledger d
  ON d.city = l.city AND d.site = l.site AND d.fuel = l.fuel
 AND d.sheet_date BETWEEN stock_date - 21 AND stock_date - 1
GROUP BY l.city, l.site, l.fuel, l.stock_date, l.stock
