-- The declared length of text columns.
SELECT unnest(names) AS column_name, max_length
FROM (VALUES
    (['seat_grade', 'price_grade', 'price_type_code'], 20),
    (['exhibition_id', 'location'], 50),
    (['age_limit', 'category', 'genre', 'rank', 'seat_grade_name', 'price_type_name'], 100),
    (['venue', 'price_grade_name'], 300),
    (['title', 'address', 'image_url', 'detail_url'], 500)
) limits(names, max_length)
