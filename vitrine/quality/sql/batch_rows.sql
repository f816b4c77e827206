-- The rows of all three batch tables.
SELECT 'batch_listings' AS table_name, * FROM batch_listings
UNION ALL BY NAME SELECT 'batch_prices' AS table_name, * FROM batch_prices
UNION ALL BY NAME SELECT 'batch_stats' AS table_name, * FROM batch_stats
