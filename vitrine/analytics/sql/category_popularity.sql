-- uses: listing_segments
WITH charted AS (
    SELECT *, week_rank BETWEEN 1 AND 10 AS is_top, count(*) FILTER (is_top) OVER (PARTITION BY exhibition_id) AS own_top_days
    FROM raw_exhibition_history JOIN listing_segments USING (exhibition_id)
    WHERE week_rank IS NOT NULL AND DATE '2026-06-15' - snapshot_date BETWEEN 0 AND 27
)
SELECT category, count(DISTINCT exhibition_id) AS listing_count, count(*) AS ranked_days,
    count(*) FILTER (is_top) AS top_ten_days,
    top_ten_days / (SELECT nullif(count(*), 0) FROM charted WHERE is_top) AS top_ten_share,
    median(week_rank) AS median_rank,
    first(exhibition_id ORDER BY own_top_days DESC, exhibition_id) FILTER (is_top) AS leader_id
FROM charted GROUP BY category
