-- uses: length_limits
WITH stored AS (
    SELECT 'raw_exhibitions' AS table_name, * FROM raw_exhibitions
    UNION ALL BY NAME SELECT 'raw_exhibition_prices' AS table_name, * FROM raw_exhibition_prices
    UNION ALL BY NAME SELECT 'raw_exhibition_stats' AS table_name, * FROM raw_exhibition_stats
    UNION ALL BY NAME SELECT 'raw_exhibition_history' AS table_name, * FROM raw_exhibition_history
), cells AS (
    FROM (SELECT exhibition_id AS id, COLUMNS(* EXCLUDE (prices_raw))::VARCHAR FROM stored)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (id, table_name))))
), faults(table_name, exhibition_id, rule, column_name) AS (
    SELECT table_name, id, 'too_long', column_name FROM cells JOIN length_limits USING (column_name)
    WHERE length(value) > max_length
    UNION ALL
    SELECT table_name, exhibition_id, 'missing', 'exhibition_id' FROM stored WHERE exhibition_id = ''
    UNION ALL
    SELECT table_name, exhibition_id, 'missing', 'title' FROM stored
    WHERE table_name = 'raw_exhibitions' AND title IS NULL
    UNION ALL
    SELECT table_name, exhibition_id, 'missing', 'sales_price' FROM stored
    WHERE table_name = 'raw_exhibition_prices' AND sales_price IS NULL
    UNION ALL
    SELECT table_name, exhibition_id, 'orphan', NULL FROM stored ANTI JOIN raw_exhibitions USING (exhibition_id)
    UNION ALL
    SELECT table_name, exhibition_id, 'repeated_key', NULL FROM stored
    QUALIFY row_number() OVER (
        PARTITION BY table_name, exhibition_id, snapshot_date, seat_grade, price_grade, price_type_code
    ) > 1
)
SELECT *, count(*) AS row_count FROM faults GROUP BY ALL
