WITH near AS (
    SELECT s.city, s.site, s.site_row, l.row_idx, l.row_idx - s.site_row AS depth, c1, c3, c4
    FROM sheet_sites s
    JOIN sheet_labels l ON l.city = s.city AND l.row_idx BETWEEN s.site_row AND s.site_row + 400
), direct AS (
    SELECT city, site, site_row,
           min(row_idx) FILTER (depth <= 19 AND c3 LIKE '%READINGS%') AS readings,
           min(row_idx) FILTER (depth <= 29 AND c3 LIKE '%ULLAGE%') AS ullage,
           min(row_idx) FILTER (depth <= 39 AND c1 LIKE '%TANK SIZE%') AS sizes,
           min(row_idx) FILTER (depth <= 19 AND regexp_matches(c1, 'INV\.? SETTING')) AS levels,
           min(row_idx) FILTER (depth <= 199 AND c4 LIKE '%3 WK AVG%') AS weeks,
           min(row_idx) FILTER (depth <= 199 AND c4 LIKE '%2 MO AVG%') AS months,
           min(row_idx) FILTER (depth <= 39 AND c1 LIKE '%SALES%'
                                AND (c1 LIKE '%ACTUAL%' OR c3 LIKE '%ACTUAL%')) AS sales
    FROM near
    GROUP BY ALL
), anchors AS (
    SELECT city, site, site_row, rule.*
    FROM (
        SELECT *, (SELECT min(row_idx) FROM near n
                   WHERE n.city = d.city AND n.site = d.site AND c3 LIKE '%LOADS%'
                     AND row_idx BETWEEN ullage + 1 AND ullage + 19) AS loads
        FROM direct d),
    LATERAL (VALUES
        ('tank_readings', readings, 1, 15, 11),
        ('tank_ullage', ullage, 1, 14, 10),
        ('fuel_loads', loads, 1, 14, 10),
        ('tank_sizes', sizes, 1, 19, 20),
        ('inventory_settings', levels, 1, 19, 20),
        ('three_week_averages', weeks, 1, 200, 101),
        ('two_month_averages', months, 1, 200, 101),
        ('actual_sales', sales, 0, 9, 10)) rule(section_name, anchor_row, nearest, farthest, length)
), ends AS (
    SELECT a.city, a.site, a.site_row, section_name, anchor_row,
           coalesce(min(n.row_idx), anchor_row + length) AS end_row,
           min(n.row_idx) IS NULL AS default_end
    FROM anchors a
    LEFT JOIN near n
      ON n.city = a.city AND n.site = a.site
     AND n.row_idx - anchor_row BETWEEN nearest AND farthest
     AND CASE section_name
           WHEN 'tank_readings' THEN regexp_matches(c3, 'ULLAGE|LOADS|CARRIER|NOTES')
           WHEN 'tank_ullage' THEN regexp_matches(c3, 'LOADS|SALES|PROJECTED|ACTUAL|CARRIER')
           WHEN 'fuel_loads' THEN regexp_matches(c3, 'SALES|CARRIER|NOTES')
                               OR regexp_matches(c1, 'SALES|CARRIER')
           WHEN 'tank_sizes' THEN c1 LIKE '%SALES%' OR c3 LIKE '%SALES%'
           WHEN 'inventory_settings' THEN c1 LIKE '%TANK SIZE%'
           WHEN 'actual_sales' THEN c4 LIKE '%READING%'
           ELSE c3 LIKE '%ACTUAL%' END
    GROUP BY a.city, a.site, a.site_row, section_name, anchor_row, length
)
SELECT city, site, section_name, anchor_row, end_row,
       CASE WHEN anchor_row IS NOT NULL THEN default_end END AS default_end,
       CASE WHEN anchor_row IS NOT NULL THEN EXISTS (
           SELECT 1 FROM sheet_sites other
           WHERE other.city = ends.city
             AND other.site_row > ends.site_row AND other.site_row < end_row) END AS overruns
FROM ends
