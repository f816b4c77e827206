-- uses: crawl_days
WITH flagged AS (
    SELECT *,
        snapshot_date = min(snapshot_date) OVER (PARTITION BY exhibition_id) AS is_new,
        EXISTS (
            FROM raw_exhibition_history o WHERE o.exhibition_id = h.exhibition_id AND o.snapshot_date = previous_crawl
        ) AS has_stayed
    FROM raw_exhibition_history h JOIN crawl_days USING (snapshot_date)
)
SELECT snapshot_date, count(*) AS listed, count(*) FILTER (is_new) AS first_seen, count(*) FILTER (has_stayed) AS stayed,
    count(*) FILTER (NOT is_new AND NOT has_stayed) AS returned,
    (SELECT count(*) FROM raw_exhibition_history o WHERE o.snapshot_date = previous_crawl) - stayed AS dropped
FROM flagged GROUP BY snapshot_date, previous_crawl
