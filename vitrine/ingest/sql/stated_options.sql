-- Price options as the feed states them. `name` is null where the item has no grade name.
-- uses: feed_records
SELECT
    run_id, request_key AS exhibition_id,
    row_number() OVER (PARTITION BY run_id, request_key ORDER BY place)::INT AS option_no,
    if(m['seatGrade'] IS NULL, '', m['seatGrade'].text) AS seat_grade,
    branch[1] AS seat_grade_name,
    if(m['priceGrade'] IS NULL, '', m['priceGrade'].text) AS price_grade,
    if(m['priceGradeName'] IS NULL, '', m['priceGradeName'].text) AS price_grade_name,
    if(m['priceTypeCode'] IS NULL, '', m['priceTypeCode'].text) AS price_type_code,
    branch[2] AS price_type_name,
    m['salesPrice'].amount AS sales_price,
    if(m['originPrice'] IS NULL, 0, m['originPrice'].amount) AS origin_price,
    if(m['discountRate'] IS NULL, 0, m['discountRate'].percent) AS discount_rate,
    m['priceGradeName'].text AS name
FROM feed_records WHERE feed = 'prices' AND sales_price IS NOT NULL
