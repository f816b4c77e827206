-- uses: timely_responses
SELECT p.response_id, p.run_id, p.request_key AS exhibition_id, count(b.response_id) AS match_count,
    min(b.response_id) AS best_response_id,
    arg_min(epoch_us(b.fetched_at) - epoch_us(p.fetched_at), b.response_id) // 1000 AS lag_ms
FROM timely_responses p
LEFT JOIN timely_responses b
    ON b.feed = 'best_prices' AND NOT b.failed AND b.run_id = p.run_id AND b.request_key = p.request_key
    AND b.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 60 SECOND
WHERE p.feed = 'prices' AND NOT p.failed GROUP BY ALL
