-- uses: incoming=timely_rows, merged_listings, late_run, parsed_rows
WITH late_listings AS (
    SELECT l.* FROM waiting_listings l JOIN late_run USING (run_id)
    WHERE is_overtaken AND NOT EXISTS (
        FROM waiting_listings newer
        WHERE newer.exhibition_id = l.exhibition_id AND (newer.run_ts, newer.run_id) > (l.run_ts, l.run_id)
    )
), listings AS (
    SELECT exhibition_id, title, location, week_rank, is_active, updated_at
    FROM merged_listings ANTI JOIN late_listings USING (exhibition_id)
    UNION ALL
    SELECT exhibition_id, l.title, l.location, l.week_rank, false, greatest(l.run_ts, m.updated_at)
    FROM late_listings l LEFT JOIN merged_listings m USING (exhibition_id)
), versions AS (
    SELECT 'price' AS part, exhibition_id, [seat_grade, price_grade, price_type_code] AS key, crawled_at, NULL AS run_ts
    FROM raw_exhibition_prices
    UNION ALL SELECT 'stats', exhibition_id, [snapshot_date::VARCHAR], crawled_at, NULL FROM raw_exhibition_stats
    UNION ALL SELECT 'listing', exhibition_id, [snapshot_date::VARCHAR], crawled_at, NULL FROM raw_exhibition_history
    UNION ALL
    SELECT DISTINCT part, exhibition_id,
        if(part = 'price', [seat_grade, price_grade, price_type_code], [as_of::VARCHAR]), run_ts, run_ts
    FROM parsed_rows SEMI JOIN waiting_listings USING (run_id) WHERE part != 'run'
), children AS (
    SELECT part, exhibition_id, crawled_at = (SELECT run_ts FROM late_run) AS is_late FROM versions
    QUALIFY rank() OVER (PARTITION BY part, exhibition_id, key ORDER BY run_ts DESC NULLS LAST) = 1
)
SELECT listings.*,
    count(*) FILTER (part = 'price') AS price_rows,
    count(*) FILTER (part = 'stats') AS stats_days,
    count(*) FILTER (part = 'listing') AS history_days,
    count(*) FILTER (part = 'price' AND is_late) AS late_prices,
    count(*) FILTER (part = 'stats' AND is_late) AS late_stats,
    count(*) FILTER (part = 'listing' AND is_late) AS late_history
FROM listings LEFT JOIN children USING (exhibition_id) GROUP BY ALL
