WITH periods AS (
    FROM raw_exhibitions WHERE venue != '' AND start_date <= end_date
), days AS (
    SELECT venue, day, count(*) AS listings, count(*) FILTER (day = start_date) AS openings,
        day - lag(day) OVER (PARTITION BY venue ORDER BY day) - 1 AS gap
    FROM (SELECT venue, start_date, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM periods)
    GROUP BY venue, day
)
SELECT venue, sum(openings)::BIGINT AS listing_count, min(day) AS first_date, max(day) AS last_date,
    count(*) AS occupied_days, max(listings) AS peak_listings, first(day ORDER BY listings DESC, day) AS peak_date,
    ifnull(max(gap), 0)::INT AS longest_gap_days
FROM days GROUP BY venue
