-- The waiting runs and their batch rows, told apart by `part`.
-- uses: waiting_runs, waiting_listings
SELECT 'run' AS part, * FROM waiting_runs
UNION ALL BY NAME SELECT 'listing' AS part, * FROM waiting_listings
UNION ALL BY NAME SELECT 'price' AS part, * FROM batch_prices JOIN waiting_runs USING (run_id) WHERE exhibition_id != ''
UNION ALL BY NAME SELECT 'stats' AS part, * FROM batch_stats JOIN waiting_runs USING (run_id) WHERE exhibition_id != ''
