-- uses: mart_price
SELECT grouping(location, category, price_range)::INT AS level, location, category, price_range,
    count(*) AS listing_count, count(*) FILTER (is_currently_on) AS current_count,
    count(*) FILTER (has_discount) AS discount_count, avg(price_min_final) AS mean_price_min,
    min(week_rank) AS best_week_rank
FROM (SELECT * REPLACE (ifnull(location, '기타') AS location) FROM mart_price)
GROUP BY CUBE (location, category, price_range) HAVING count(*) > 0
