-- uses: upsert_prices
SELECT exhibition_id, count(*) AS price_rows, min(sales_price) FILTER (sales_price > 0) AS price_min,
    max(sales_price) FILTER (sales_price > 0) AS price_max, sum(ifnull(sales_price, 0))::BIGINT AS price_total,
    max(crawled_at) AS last_crawled_at
FROM upsert_prices GROUP BY ALL
