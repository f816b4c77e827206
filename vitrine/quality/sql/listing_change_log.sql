-- uses: waiting_listings
WITH cells AS (
    SELECT run_ts, run_id, exhibition_id,
        unnest(['title', 'venue', 'location', 'category', 'start_date', 'end_date']) AS column_name,
        unnest([title, venue, location, category, start_date::VARCHAR, end_date::VARCHAR]) AS new_value
    FROM (FROM raw_exhibitions UNION ALL BY NAME FROM waiting_listings)
)
SELECT run_id, exhibition_id, column_name, lag(new_value) OVER versions AS old_value, new_value
FROM cells
WINDOW versions AS (PARTITION BY exhibition_id, column_name ORDER BY run_ts NULLS FIRST, run_id)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
