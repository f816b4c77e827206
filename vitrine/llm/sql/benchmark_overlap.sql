-- Every window of every item against every run of as many document words.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT
        is_item, id, row_number() OVER () AS row_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS size, array_to_string(words[first:first + 9], ' ') AS run
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts (first)
    WHERE is_item AND len(words) > 0
),
numbered AS (
    SELECT row_no, unnest(words) AS word, unnest(generate_series(1, len(words))) AS first FROM split WHERE NOT is_item
),
runs AS (
    SELECT row_no, first, size, string_agg(word, ' ') OVER ahead AS run
    FROM numbered, (SELECT DISTINCT size FROM windows)
    WINDOW ahead AS (PARTITION BY row_no, size ORDER BY first ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
),
hits AS (
    SELECT
        row_no,
        count(DISTINCT word_no) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(first, first + size)) AS word_no FROM runs JOIN windows USING (size, run)
    )
    GROUP BY row_no
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
