-- uses: waiting_runs
SELECT * EXCLUDE (seq, run_id, run_ts)
FROM (
    FROM raw_exhibition_stats
    UNION ALL BY NAME
    SELECT seq, run_id, run_ts, exhibition_id, try_cast(COLUMNS('_rate$')::VARCHAR AS DECIMAL(5, 2)), stats_raw,
        as_of AS snapshot_date, run_ts AS crawled_at
    FROM batch_stats JOIN waiting_runs USING (run_id) WHERE exhibition_id != ''
)
QUALIFY row_number() OVER (PARTITION BY exhibition_id, snapshot_date ORDER BY run_ts DESC, run_id DESC, seq DESC) = 1
