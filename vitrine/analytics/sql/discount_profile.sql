-- uses: stage_prices, listing_segments
WITH discounts AS (
    SELECT *, discount_rate_calc::DOUBLE AS rate, avg(rate) OVER own AS own_mean, row_number() OVER own AS option_no
    FROM stage_prices JOIN listing_segments USING (exhibition_id) WHERE is_discount
    WINDOW own AS (PARTITION BY exhibition_id, price_type_name)
)
SELECT category, price_type_name, count(*) AS option_count, count(DISTINCT exhibition_id) AS listing_count,
    count(*) - count(rate) AS unknown_count, median(rate) AS median_rate,
    avg(own_mean) FILTER (option_no = 1) AS mean_listing_rate, max(discount_amount) AS max_amount
FROM discounts GROUP BY ALL
