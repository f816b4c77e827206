-- The table and listing of every price, stats and history row after loading `incoming`.
-- uses: loaded_runs
WITH stored AS (
    SELECT 'price' AS part, exhibition_id, [seat_grade, price_grade, price_type_code] AS key FROM raw_exhibition_prices
    UNION ALL SELECT 'stats', exhibition_id, [snapshot_date::VARCHAR] FROM raw_exhibition_stats
    UNION ALL SELECT 'history', exhibition_id, [snapshot_date::VARCHAR] FROM raw_exhibition_history
), written AS (
    SELECT DISTINCT replace(part, 'listing', 'history'), exhibition_id,
        if(part = 'price', [seat_grade, price_grade, price_type_code], [as_of::VARCHAR])
    FROM incoming SEMI JOIN loaded_runs USING (run_id) WHERE part != 'run'
)
SELECT part, exhibition_id FROM (SELECT *, 0 AS version FROM stored UNION ALL SELECT *, 1 FROM written)
QUALIFY version = max(version) OVER (PARTITION BY part, exhibition_id, key)
