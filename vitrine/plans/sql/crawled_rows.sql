-- The landed runs and their batch rows, told apart by `part`.
-- uses: crawl_batch_listings, crawl_batch_prices, booking_rates
SELECT * FROM (
    SELECT 'run' AS part, run_id FROM crawl_runs WHERE status = 'landed'
    UNION ALL BY NAME SELECT 'listing' AS part, * FROM crawl_batch_listings
    UNION ALL BY NAME SELECT 'price' AS part, * FROM crawl_batch_prices
    UNION ALL BY NAME SELECT 'stats' AS part, * FROM booking_rates
) JOIN crawl_runs USING (run_id)
