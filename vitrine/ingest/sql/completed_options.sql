-- uses: stated_options, parse_best_prices, landed_items
WITH preferred AS (
    SELECT
        o.* REPLACE (
            coalesce(nullif(b.origin_price, 0), o.origin_price) AS origin_price,
            coalesce(nullif(b.discount_rate, 0), o.discount_rate) AS discount_rate
        )
    FROM stated_options o
    SEMI JOIN landed_items USING (run_id, exhibition_id)
    LEFT JOIN parse_best_prices b USING (run_id, exhibition_id, price_grade)
), rated AS (
    SELECT preferred.* REPLACE (
        if(origin_price = 0 AND sales_price > 0 AND fallback_rate > 0 AND (discount_rate > 0) IS NOT TRUE,
            fallback_rate, discount_rate) AS discount_rate
    )
    FROM preferred
    LEFT JOIN (SELECT DISTINCT run_id, exhibition_id, fallback_rate FROM parse_best_prices) USING (run_id, exhibition_id)
), worked_back AS (
    SELECT *, sales_price / nullif(1 - discount_rate / 100, 0) AS gross FROM rated
)
SELECT * EXCLUDE (gross) REPLACE (
    if(origin_price = 0 AND sales_price > 0 AND discount_rate > 0,
        try_cast(if(gross - floor(gross) = 0.5, 2 * round(gross / 2), round(gross)) AS INT), origin_price) AS origin_price
)
FROM worked_back
