SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, feed, count(*) AS responses,
    count(*) - count(http_status) AS timeouts, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status != 429) AS other_errors,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 10 MINUTE) AS late
FROM (SELECT DISTINCT * EXCLUDE (body) FROM detail_responses) GROUP BY ALL
