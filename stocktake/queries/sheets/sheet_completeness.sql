SELECT city, count(site) AS city_sites, count(*) FILTER (is_complete) AS city_complete_sites
FROM (SELECT DISTINCT city FROM sheet_cells)
LEFT JOIN site_structure_report USING (city)
GROUP BY city
