-- uses: graded_responses
WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, feed) AS feed_responses
    FROM graded_responses WHERE is_chosen AND feed IN ('summary', 'place', 'booking')
), counted AS (
    SELECT run_id, feed, m.key AS member,
        CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
        count(*) AS response_count, feed_responses
    FROM chosen, json_each(payload) m GROUP BY ALL
)
SELECT *, min(run_id) OVER (PARTITION BY feed, member, json_type) AS first_run_id FROM counted
