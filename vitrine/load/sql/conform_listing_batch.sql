SELECT b.* REPLACE (
    try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
    try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
    try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date,
    [{
        'name': o ->> 'name',
        'price': try_cast(regexp_extract(o ->> 'price', '^-?\d+$') AS INT),
        'type': o ->> 'type',
        'seat_grade': o ->> 'seat_grade',
        'origin_price': try_cast(regexp_extract(o ->> 'origin_price', '^-?\d+$') AS INT),
        'discount_rate': try_cast(o ->> 'discount_rate' AS DECIMAL(5, 2))
    } FOR o IN from_json(if(json_valid(prices_raw), prices_raw, NULL), '["JSON"]')] AS prices_raw,
    is_active IS NOT FALSE AS is_active,
    coalesce(try_cast(crawled_at AS TIMESTAMP), run_ts) AS crawled_at
), run_ts AS updated_at
FROM batch_listings b LEFT JOIN crawl_runs USING (run_id)
