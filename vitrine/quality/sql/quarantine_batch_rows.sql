-- uses: length_limits
WITH cells AS (
    SELECT 'batch_listings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM batch_listings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
    UNION ALL
    SELECT 'batch_prices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM batch_prices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
    UNION ALL
    SELECT 'batch_stats', * FROM (SELECT COLUMNS(*)::VARCHAR FROM batch_stats)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
)
SELECT table_name, seq::BIGINT AS seq, column_name,
    CASE
        WHEN value IS NULL THEN if(column_name IN ('exhibition_id', 'title', 'sales_price'), 'missing', NULL)
        WHEN column_name = 'exhibition_id' AND value = '' THEN 'missing'
        WHEN length(value) > max_length THEN 'too_long'
        WHEN column_name LIKE '%itude' AND try_cast(value AS DECIMAL(10, 7)) IS NULL THEN 'too_large'
        WHEN column_name LIKE '%rate' AND try_cast(value AS DECIMAL(5, 2)) IS NULL THEN 'too_large'
        WHEN column_name LIKE '%date' AND try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL THEN 'bad_date'
        WHEN column_name = 'prices_raw' AND json_type(if(json_valid(value), value, '0')) != 'ARRAY' THEN 'bad_json'
    END AS rule
FROM cells LEFT JOIN length_limits USING (column_name)
WHERE rule IS NOT NULL
