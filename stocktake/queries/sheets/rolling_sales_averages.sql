SELECT city, site, fuel, today.sheet_date, today.sold,
       avg(past.sold) FILTER (past.sheet_date > today.sheet_date - 21) AS avg_3_weeks,
       count(past.sold) FILTER (past.sheet_date > today.sheet_date - 21) AS days_3_weeks,
       avg(past.sold) AS avg_2_months, count(past.sold) AS days_2_months
FROM daily_fuel_ledger today
JOIN daily_fuel_ledger past USING (city, site, fuel)
WHERE today.sold IS NOT NULL AND today.sheet_date - past.sheet_date BETWEEN 0 AND 59
GROUP BY ALL
