-- uses: stage_listings, stage_prices, stage_stats, mart_current
WITH nulls(relation, column_name, failures) AS (
    SELECT 'raw_exhibitions', 'exhibition_id', count(*) - count(exhibition_id) FROM raw_exhibitions
    UNION ALL SELECT 'raw_exhibition_prices', 'exhibition_id', count(*) - count(exhibition_id) FROM raw_exhibition_prices
    UNION ALL SELECT 'raw_exhibition_stats', 'exhibition_id', count(*) - count(exhibition_id) FROM raw_exhibition_stats
    UNION ALL SELECT 'raw_exhibition_history', 'exhibition_id', count(*) - count(exhibition_id) FROM raw_exhibition_history
    UNION ALL SELECT 'stage_listings', 'exhibition_id', count(*) - count(exhibition_id) FROM stage_listings
    UNION ALL SELECT 'stage_prices', 'exhibition_id', count(*) - count(exhibition_id) FROM stage_prices
    UNION ALL SELECT 'stage_stats', 'exhibition_id', count(*) - count(exhibition_id) FROM stage_stats
    UNION ALL SELECT 'mart_current', 'exhibition_id', count(*) - count(exhibition_id) FROM mart_current
    UNION ALL SELECT 'raw_exhibitions', 'title', count(*) - count(title) FROM raw_exhibitions
    UNION ALL SELECT 'raw_exhibition_prices', 'sales_price', count(*) - count(sales_price) FROM raw_exhibition_prices
    UNION ALL SELECT 'raw_exhibition_stats', 'snapshot_date', count(*) - count(snapshot_date) FROM raw_exhibition_stats
    UNION ALL SELECT 'raw_exhibition_history', 'snapshot_date', count(*) - count(snapshot_date) FROM raw_exhibition_history
), repeats(relation, failures) AS (
    SELECT 'raw_exhibitions', count(*) FROM (SELECT 1 FROM raw_exhibitions GROUP BY exhibition_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stage_listings', count(*) FROM (SELECT 1 FROM stage_listings GROUP BY exhibition_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_current', count(*) FROM (SELECT 1 FROM mart_current GROUP BY exhibition_id HAVING count(*) > 1)
)
SELECT relation, column_name, 'not_null' AS test, failures, failures = 0 AS passed FROM nulls
UNION ALL SELECT relation, 'exhibition_id', 'unique', failures, failures = 0 FROM repeats
