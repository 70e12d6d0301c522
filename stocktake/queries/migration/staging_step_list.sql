SELECT place_id, country_region AS country, replace(sub_region_1, ' Province', '') AS region_name,
       report_date, retail_pct, transit_pct, country || ' / ' || region_name AS area_label
FROM typed_mobility
WHERE sub_region_1 <> ''
