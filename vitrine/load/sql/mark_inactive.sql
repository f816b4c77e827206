-- uses: waiting_runs
WITH seen AS (
    SELECT exhibition_id, run_ts
    FROM batch_listings JOIN (FROM waiting_runs ORDER BY run_ts DESC, run_id DESC LIMIT 1) USING (run_id)
    WHERE exhibition_id != ''
), flagged AS (
    SELECT *, is_active IS TRUE AND EXISTS (FROM seen) AND exhibition_id NOT IN (SELECT exhibition_id FROM seen) AS gone
    FROM raw_exhibitions
)
SELECT exhibition_id, is_active AND NOT gone AS is_active,
    if(gone, (SELECT max(run_ts) FROM seen), updated_at) AS updated_at, gone AS deactivated
FROM flagged
