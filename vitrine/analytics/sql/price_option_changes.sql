WITH snapshots AS (
    SELECT *, lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
    FROM raw_exhibition_history WHERE prices_raw IS NOT NULL
    WINDOW days AS (PARTITION BY exhibition_id ORDER BY snapshot_date)
), options AS (
    SELECT exhibition_id, previous_date, snapshot_date, next_date, to_json([o.seat_grade, o.name, o.type]) AS option,
        min(o.price) AS price
    FROM snapshots, unnest(prices_raw) entries(o) WHERE o.price IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT exhibition_id, next_date AS snapshot_date, snapshot_date AS previous_date, option, price AS old_price
    FROM options WHERE next_date IS NOT NULL
), later AS (
    SELECT exhibition_id, snapshot_date, previous_date, option, price AS new_price
    FROM options WHERE previous_date IS NOT NULL
)
SELECT exhibition_id, snapshot_date, option ->> 0 AS seat_grade, option ->> 1 AS name, option ->> 2 AS type, previous_date,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'withdrawn' ELSE 'repriced' END AS change,
    old_price, new_price
FROM earlier FULL JOIN later USING (exhibition_id, snapshot_date, previous_date, option)
WHERE old_price IS DISTINCT FROM new_price
