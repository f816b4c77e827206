WITH ids AS (
    SELECT 'raw_exhibitions' AS table_name, exhibition_id FROM raw_exhibitions
    UNION ALL SELECT 'raw_exhibition_prices', exhibition_id FROM raw_exhibition_prices
    UNION ALL SELECT 'raw_exhibition_stats', exhibition_id FROM raw_exhibition_stats
    UNION ALL SELECT 'raw_exhibition_history', exhibition_id FROM raw_exhibition_history
), remaining AS (
    SELECT exhibition_id AS kept_id FROM raw_exhibitions
    WHERE (NOT is_active AND end_date < DATE '2026-01-01') IS NOT TRUE
)
SELECT table_name, count(kept_id) AS kept_rows, count(exhibition_id) - count(kept_id) AS deleted_rows,
    count(DISTINCT kept_id) AS kept_listings
FROM unnest(['raw_exhibitions', 'raw_exhibition_prices', 'raw_exhibition_stats', 'raw_exhibition_history']) t(table_name)
LEFT JOIN ids USING (table_name)
LEFT JOIN remaining ON kept_id = exhibition_id
GROUP BY ALL
