WITH blocks AS (
    SELECT s.city, site, site_row + 1 AS marker_row, min(m.row_idx) AS next_marker
    FROM sheet_sites s
    LEFT JOIN (SELECT * FROM sheet_labels WHERE regexp_matches(c1, 'INV\.? SETTING')) m
           ON m.city = s.city AND m.row_idx > site_row + 1
    GROUP BY ALL
), block_rows AS (
    SELECT site, l.*,
           min(row_idx) FILTER (contains(c1, 'PROJECTED') OR contains(c3, 'PROJECTED'))
               OVER (PARTITION BY l.city, site) AS first_row
    FROM blocks b
    JOIN sheet_labels l
      ON l.city = b.city AND row_idx >= marker_row AND coalesce(row_idx < next_marker, true)
), projected_rows AS (
    SELECT * FROM block_rows
    WHERE row_idx >= first_row
    QUALIFY NOT bool_or(row_idx > first_row AND (contains(c1, 'ACTUAL') OR contains(c3, 'ACTUAL')))
                OVER (PARTITION BY city, site ORDER BY row_idx)
), projections AS (
    SELECT city, site, fuel, sheet_date,
           coalesce(max(amount) FILTER (is_total), sum(amount)) AS projected
    FROM projected_rows
    JOIN sheet_numbers USING (city, row_idx)
    JOIN (SELECT city, sheet_date, max(col_idx) AS col_idx FROM sheet_date_axis GROUP BY ALL)
         USING (city, col_idx)
    WHERE regexp_matches(c4, '87|88|91|DSL|RACING|RED') AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT city, site, fuel, count(*) AS projected_days, count(sold) AS compared_days,
       sum(projected) FILTER (sold IS NOT NULL) AS projected_sum, sum(sold) AS sold_sum,
       avg(abs(projected - sold)) AS mean_abs_error
FROM projections
LEFT JOIN daily_fuel_ledger USING (city, site, fuel, sheet_date)
GROUP BY ALL
