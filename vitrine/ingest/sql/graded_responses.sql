-- Each distinct detail response with its payload and outcome.
WITH documents AS (
    SELECT DISTINCT response_id, run_id, feed, request_key, http_status, if(json_valid(body), body, NULL)::JSON AS doc
    FROM detail_responses
), opened AS (
    SELECT *, feed = 'prices' AND NOT json_exists(doc, '$.common') AS is_bare, if(is_bare, doc, (doc -> '$.data')) AS sent
    FROM documents
), decoded AS (
    SELECT *,
        if(feed = 'booking' AND json_type(sent) = 'VARCHAR' AND json_valid(sent ->> '$'), sent ->> '$', sent::VARCHAR)::JSON
            AS payload
    FROM opened
), graded AS (
    SELECT response_id, run_id, feed, request_key, payload,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN NOT is_bare AND (doc ->> '$.common.message') IS DISTINCT FROM 'success' THEN 'refused'
            WHEN sent IS NULL OR json(sent)::VARCHAR IN ('null', '""', '{}', '[]') THEN 'empty'
            WHEN json_type(payload) != if(feed = 'best_prices', 'ARRAY', 'OBJECT') THEN 'bad_shape'
            ELSE 'ok'
        END AS outcome
    FROM decoded
)
SELECT *,
    (response_id = max(response_id) FILTER (outcome = 'ok') OVER (PARTITION BY run_id, feed, request_key)) IS TRUE
        AS is_chosen
FROM graded
