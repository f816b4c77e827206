-- Stored rows tie for last place, so they all stay unless a batch row has their key.
-- uses: waiting_runs
SELECT * EXCLUDE (seq, run_id, as_of, run_ts)
FROM (
    FROM raw_exhibition_prices
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(discount_rate::VARCHAR AS DECIMAL(5, 2)) AS discount_rate), run_ts AS crawled_at
    FROM batch_prices JOIN waiting_runs USING (run_id) WHERE exhibition_id != ''
)
QUALIFY rank() OVER (
    PARTITION BY exhibition_id, seat_grade, price_grade, price_type_code ORDER BY run_ts DESC, run_id DESC, seq DESC
) = 1
