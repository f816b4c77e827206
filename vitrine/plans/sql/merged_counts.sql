-- uses: merged_listings, merged_children
SELECT count(*) AS total, count(*) FILTER (is_active) AS active,
    (SELECT count(*) FROM merged_children WHERE part = 'history') AS history,
    (SELECT count(*) FROM merged_children WHERE part = 'price') AS prices,
    (SELECT count(*) FROM merged_children WHERE part = 'stats') AS stats_records,
    count(prices_raw) FILTER (is_active) AS price_collected
FROM merged_listings
