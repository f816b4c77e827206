-- The state of each listing after loading `incoming`.
-- uses: loaded_runs
WITH last_written AS (
    SELECT * FROM (
        SELECT exhibition_id, title, location, week_rank, prices_raw, is_active, updated_at, 0 AS run_no
        FROM raw_exhibitions
        UNION ALL
        SELECT exhibition_id, title, location, week_rank, prices_raw, is_active, run_ts, run_no
        FROM incoming JOIN loaded_runs USING (run_id, run_ts) WHERE part = 'listing'
    ) QUALIFY run_no = max(run_no) OVER (PARTITION BY exhibition_id)
)
SELECT exhibition_id, title, location, week_rank, prices_raw,
    if(is_active AND later.run_id IS NOT NULL, false, is_active) AS is_active,
    if(last_written.is_active AND later.run_id IS NOT NULL, later.run_ts, updated_at) AS updated_at
FROM last_written LEFT JOIN loaded_runs later ON later.run_no = last_written.run_no + 1
