-- uses: timely_responses
WITH spaced AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY run_id, feed, request_key ORDER BY fetched_at) AS pause
    FROM timely_responses
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (PARTITION BY run_id, feed, request_key ORDER BY fetched_at) AS burst
    FROM spaced
)
SELECT run_id, feed, request_key, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
    count(*) FILTER (failed) AS failures, NOT arg_max(failed, response_id) AS recovered
FROM numbered GROUP BY run_id, feed, request_key, burst HAVING attempts > 1 AND failures > 0
