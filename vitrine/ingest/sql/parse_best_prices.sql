-- uses: feed_records
WITH grades AS (
    SELECT run_id, request_key AS exhibition_id, m['priceGrade'].string AS price_grade,
        min(place[1]) OVER grade AS first_place,
        if(m['originPrice'] IS NULL, 0, m['originPrice'].amount) AS origin_price,
        if(m['discountRate'] IS NULL, 0, m['discountRate'].percent) AS discount_rate
    FROM feed_records WHERE feed = 'best_prices' AND price_grade != ''
    WINDOW grade AS (PARTITION BY run_id, request_key, m['priceGrade'].string)
    QUALIFY place[1] = max(place[1]) OVER grade
)
SELECT run_id, exhibition_id, price_grade, row_number() OVER (listing ORDER BY first_place)::INT AS grade_no,
    origin_price, discount_rate,
    ifnull(arg_min(discount_rate, first_place) FILTER (discount_rate > 0) OVER listing, 0) AS fallback_rate
FROM grades WINDOW listing AS (PARTITION BY run_id, exhibition_id)
