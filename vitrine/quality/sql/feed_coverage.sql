-- uses: parse_list_items, graded_responses
WITH requests AS (
    SELECT run_id, feed, request_key, bool_or(outcome = 'ok') AS is_ok FROM graded_responses GROUP BY ALL
), wanted AS (
    SELECT run_id, unnest(['summary', 'prices', 'best_prices', 'booking']) AS feed, exhibition_id AS request_key, 1 AS id
    FROM parse_list_items
)
SELECT run_id, feed, count(id) AS listed, count(id) FILTER (is_ok) AS answered, count(id) FILTER (NOT is_ok) AS unusable,
    count(id) FILTER (is_ok IS NULL) AS unrequested, count(*) - count(id) AS unlisted
FROM wanted FULL JOIN requests USING (run_id, feed, request_key)
GROUP BY ALL HAVING listed > 0
