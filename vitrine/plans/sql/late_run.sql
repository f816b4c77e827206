-- The third waiting run, and whether a newer one with listings overtakes it.
-- uses: waiting_runs, waiting_listings
SELECT run_id, run_ts,
    EXISTS (FROM waiting_listings newer WHERE (newer.run_ts, newer.run_id) > (third.run_ts, third.run_id)) AS is_overtaken
FROM (FROM waiting_runs ORDER BY run_ts, run_id LIMIT 1 OFFSET 2) third
