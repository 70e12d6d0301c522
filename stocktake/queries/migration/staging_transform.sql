SELECT * EXCLUDE (place_id) FROM typed_mobility WHERE coalesce(sub_region_1, '') = ''
