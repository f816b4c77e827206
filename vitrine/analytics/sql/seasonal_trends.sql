-- uses: priced_history, listing_segments
WITH seasonal AS (
    SELECT *, (date_trunc('quarter', snapshot_date + INTERVAL 1 MONTH) - INTERVAL 1 MONTH)::DATE AS season_start,
        count(DISTINCT exhibition_id) OVER (PARTITION BY season_start) AS season_listings
    FROM priced_history JOIN listing_segments USING (exhibition_id)
), mix AS (
    SELECT season_start, category, count(DISTINCT exhibition_id) AS listing_count,
        count(DISTINCT exhibition_id) / max(season_listings) AS listing_share,
        avg(week_rank) AS mean_week_rank, avg(price_min) AS mean_entry_price
    FROM seasonal GROUP BY ALL
)
SELECT m.season_start, m.category, m.listing_count, m.listing_share, m.listing_share - p.listing_share AS share_change,
    m.mean_week_rank, m.mean_entry_price
FROM mix m
LEFT JOIN mix p ON p.category IS NOT DISTINCT FROM m.category AND p.season_start = m.season_start - INTERVAL 3 MONTH
