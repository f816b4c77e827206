SELECT table_name, snapshot_date, count(*) AS row_count, count(DISTINCT exhibition_id) AS listing_count
FROM (
    SELECT 'raw_exhibitions' AS table_name, exhibition_id, NULL::DATE AS snapshot_date FROM raw_exhibitions
    UNION ALL SELECT 'raw_exhibition_prices', exhibition_id, NULL FROM raw_exhibition_prices
    UNION ALL SELECT 'raw_exhibition_stats', exhibition_id, snapshot_date FROM raw_exhibition_stats
    UNION ALL SELECT 'raw_exhibition_history', exhibition_id, snapshot_date FROM raw_exhibition_history
) GROUP BY ALL
