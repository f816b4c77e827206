-- Every window of 13 words against the smallest id that has it.
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, row_no, unnest(words) AS word, unnest(generate_series(1, len(words))) AS word_no FROM split
),
windows AS (
    SELECT doc_id, row_no, word_no AS first, string_agg(word, ' ') OVER ahead AS run
    FROM numbered
    WINDOW ahead AS (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (
    SELECT row_no, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
),
removed AS (
    SELECT DISTINCT row_no, unnest(range(first, first + 13)) AS word_no FROM repeats
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS text
    FROM numbered ANTI JOIN removed USING (row_no, word_no)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_no)
