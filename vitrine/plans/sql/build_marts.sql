-- uses: stage_listings, stage_prices, stage_stats, mart_current, mart_location, mart_price, mart_age_gender
SELECT 'stage_listings' AS model, 'view' AS kind, count(*) AS row_count, count(DISTINCT exhibition_id) AS listing_count
FROM stage_listings
UNION ALL SELECT 'stage_prices', 'view', count(*), count(DISTINCT exhibition_id) FROM stage_prices
UNION ALL SELECT 'stage_stats', 'view', count(*), count(DISTINCT exhibition_id) FROM stage_stats
UNION ALL SELECT 'mart_current', 'table', count(*), count(DISTINCT exhibition_id) FROM mart_current
UNION ALL SELECT 'mart_location', 'table', count(*), ifnull(sum(total_count), 0)::BIGINT FROM mart_location
UNION ALL SELECT 'mart_price', 'table', count(*), count(DISTINCT exhibition_id) FROM mart_price
UNION ALL SELECT 'mart_age_gender', 'table', count(*), count(DISTINCT exhibition_id) FROM mart_age_gender
