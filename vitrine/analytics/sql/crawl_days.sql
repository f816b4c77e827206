SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_crawl
FROM raw_exhibition_history GROUP BY snapshot_date
