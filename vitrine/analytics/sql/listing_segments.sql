SELECT exhibition_id, is_active, ifnull(location, '기타') AS location, nullif(category, '') AS category FROM raw_exhibitions
