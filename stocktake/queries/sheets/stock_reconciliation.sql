SELECT *, sum(stock_gap) OVER (PARTITION BY city, site, fuel ORDER BY sheet_date) AS running_gap
FROM (
    SELECT city, site, fuel, today.sheet_date,
           today.stock + coalesce(today.delivered, 0) - today.sold AS expected_stock,
           tomorrow.stock AS next_stock, next_stock - expected_stock AS stock_gap
    FROM daily_fuel_ledger today
    JOIN daily_fuel_ledger tomorrow USING (city, site, fuel)
    WHERE tomorrow.sheet_date = today.sheet_date + 1 AND stock_gap IS NOT NULL)
