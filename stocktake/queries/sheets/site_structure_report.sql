SELECT *, has_readings AND has_tank_sizes AND has_inv_settings AS is_complete,
       count(*) OVER (PARTITION BY city) AS city_sites,
       count(*) FILTER (has_readings AND has_tank_sizes AND has_inv_settings)
           OVER (PARTITION BY city) AS city_complete_sites
FROM (
    SELECT s.city, site, site_row,
           bool_or(c1 LIKE '%READINGS%' AND c1 NOT LIKE '%AM READING%'
                   OR c3 LIKE '%READINGS%' AND c3 NOT LIKE '%AM READING%') AS has_readings,
           bool_or(c1 LIKE '%TANK SIZE%' OR c3 LIKE '%TANK SIZE%') AS has_tank_sizes,
           bool_or(regexp_matches(c1 || '|' || c3, 'INV\.? SETTING')) AS has_inv_settings
    FROM sheet_sites s
    JOIN sheet_labels l ON l.city = s.city AND row_idx BETWEEN site_row AND site_row + 39
    GROUP BY ALL)
