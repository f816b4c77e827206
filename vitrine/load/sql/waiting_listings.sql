-- The conformed record that counts for each waiting run and listing.
-- uses: conform_listing_batch, waiting_runs
SELECT * FROM conform_listing_batch JOIN waiting_runs USING (run_id)
WHERE exhibition_id != ''
QUALIFY seq = max(seq) OVER (PARTITION BY run_id, exhibition_id)
