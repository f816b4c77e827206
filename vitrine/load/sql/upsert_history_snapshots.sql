-- uses: waiting_listings
SELECT * EXCLUDE (run_id, run_ts)
FROM (
    FROM raw_exhibition_history
    UNION ALL BY NAME
    SELECT run_id, run_ts, exhibition_id, day_rank, week_rank, month_rank, prices_raw,
        as_of AS snapshot_date, run_ts AS crawled_at
    FROM waiting_listings
)
QUALIFY row_number() OVER (PARTITION BY exhibition_id, snapshot_date ORDER BY run_ts DESC, run_id DESC) = 1
