SELECT city, site, product,
       count(tank_size) AS size_rows, sum(tank_size) AS size_sum,
       count(desired_level) AS level_rows, sum(desired_level) AS level_sum,
       sum(tank_size) FILTER (NOT is_total) AS tank_size_sum,
       sum(desired_level) FILTER (NOT is_total) AS tank_level_sum
FROM (SELECT * FROM tank_capacity_export UNION ALL BY NAME SELECT * FROM desired_levels_export)
GROUP BY ALL
