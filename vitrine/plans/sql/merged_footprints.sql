-- uses: merged_listings, merged_children
SELECT exhibition_id, title, location, week_rank, is_active, updated_at,
    count(*) FILTER (part = 'price') AS price_rows,
    count(*) FILTER (part = 'stats') AS stats_days,
    count(*) FILTER (part = 'history') AS history_days
FROM merged_listings LEFT JOIN merged_children USING (exhibition_id) GROUP BY ALL
