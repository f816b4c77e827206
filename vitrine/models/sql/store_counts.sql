SELECT
    count(*) AS total,
    count(*) FILTER (is_active) AS active,
    (SELECT count(*) FROM raw_exhibition_history) AS history,
    (SELECT count(*) FROM raw_exhibition_prices) AS prices,
    (SELECT count(*) FROM raw_exhibition_stats) AS stats_records,
    count(prices_raw) FILTER (is_active) AS price_collected
FROM raw_exhibitions
