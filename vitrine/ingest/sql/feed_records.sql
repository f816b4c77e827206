-- Every JSON object that stands for a record. `m` maps its members to each way of reading their value,
-- and `place` orders the records of a response or list.
-- uses: graded_responses, kept_pages
WITH chosen AS (
    SELECT feed, run_id, request_key, payload FROM graded_responses WHERE is_chosen
), objects AS (
    SELECT feed, run_id, request_key, []::BIGINT[] AS place, []::VARCHAR[] AS branch, payload AS object
    FROM chosen WHERE feed IN ('summary', 'place')
    UNION ALL
    SELECT feed, run_id, request_key, [], [], payload -> 'ageGender'
    FROM chosen WHERE feed = 'booking' AND json_type(payload, '$.ageGender') = 'OBJECT'
    UNION ALL
    SELECT feed, run_id, request_key, [item.key::BIGINT], [], item.value
    FROM chosen, json_each(payload) item WHERE feed = 'best_prices' AND item.type = 'OBJECT'
    UNION ALL
    SELECT feed, run_id, request_key, [seat.id::BIGINT, kind.id::BIGINT, item.id::BIGINT], [seat.key, kind.key], item.value
    FROM chosen, json_each(payload) seat, json_each(seat.value) kind, json_each(kind.value) item
    WHERE feed = 'prices' AND seat.type = 'OBJECT' AND kind.type = 'ARRAY' AND item.type = 'OBJECT'
    UNION ALL
    SELECT 'list', run_id, NULL, [list_id, page_no, item.key::BIGINT + 1], [], item.value
    FROM kept_pages, json_each(items) item WHERE item.type = 'OBJECT'
), members AS (
    SELECT feed, run_id, request_key, place, branch, member.key, member.type, member.value ->> '$' AS t,
        if(member.type = 'VARCHAR', t, NULL) AS s,
        if(member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), t, NULL)::DOUBLE AS n
    FROM objects, json_each(object) member
)
SELECT feed, run_id, request_key, place, branch, map_from_entries(list((key, {
    'text': t,
    'string': s,
    'id': CASE WHEN s != '' OR (type LIKE '%BIGINT' AND n != 0) THEN t END,
    'url': regexp_replace(nullif(s, ''), '^//', 'https://'),
    'day': CASE WHEN regexp_full_match(s, '\d{8}') AND s >= '0001' THEN try_strptime(s, '%Y%m%d')::DATE END,
    'minute': CASE WHEN regexp_full_match(s, '\d{12}') AND s >= '0001' THEN try_strptime(s, '%Y%m%d%H%M') END,
    'rank': CASE WHEN n != 0 THEN try_cast(trunc(n) AS INT)
        WHEN regexp_full_match(s, '\s*[+-]?\d+\s*') THEN try_cast(s AS INT) END,
    'measure': CASE WHEN n != 0 THEN n
        WHEN regexp_full_match(s, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(s AS DOUBLE) END,
    'amount': CASE WHEN regexp_full_match(t, '-?(0|[1-9]\d*)') THEN try_cast(t AS INT) END,
    'percent': CASE WHEN regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(t AS DOUBLE) END
}))) AS m
FROM members GROUP BY ALL
