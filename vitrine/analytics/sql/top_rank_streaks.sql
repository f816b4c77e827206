-- uses: crawl_days
WITH on_top AS (
    SELECT *, (lag(snapshot_date) OVER (PARTITION BY exhibition_id ORDER BY snapshot_date) = previous_crawl) AS goes_on
    FROM raw_exhibition_history JOIN crawl_days USING (snapshot_date) WHERE week_rank BETWEEN 1 AND 10
), streaks AS (
    SELECT *, max(if(goes_on, NULL, snapshot_date)) OVER (PARTITION BY exhibition_id ORDER BY snapshot_date) AS first_date
    FROM on_top
)
SELECT exhibition_id, first_date, max(snapshot_date) AS last_date, count(*) AS crawl_days, min(week_rank) AS best_rank,
    last_date = (SELECT max(snapshot_date) FROM crawl_days) AS is_open
FROM streaks GROUP BY exhibition_id, first_date
