WITH periods AS (
    SELECT ifnull(location, '기타') AS location, start_date, end_date
    FROM raw_exhibitions WHERE start_date <= end_date AND start_date <= DATE '2026-06-15'
), calendar AS (
    SELECT location, unnest(generate_series(min(start_date), DATE '2026-06-15', INTERVAL 1 DAY))::DATE AS day
    FROM periods GROUP BY location
)
SELECT location, day, count(*) FILTER (start_date = day) AS opened, count(*) FILTER (end_date = day) AS closed,
    count(*) FILTER (day BETWEEN start_date AND end_date) AS running
FROM calendar JOIN periods USING (location) GROUP BY ALL
