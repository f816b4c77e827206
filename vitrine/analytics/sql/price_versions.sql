-- uses: priced_history
WITH flagged AS (
    SELECT *, [price_min, price_max] IS DISTINCT FROM lag([price_min, price_max]) OVER days AS is_new
    FROM priced_history WHERE prices_raw IS NOT NULL
    WINDOW days AS (PARTITION BY exhibition_id ORDER BY snapshot_date)
), numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY exhibition_id ORDER BY snapshot_date)::INT AS version_no FROM flagged
)
SELECT exhibition_id, version_no, price_min, price_max, min(snapshot_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY exhibition_id ORDER BY version_no) AS valid_to, count(*) AS snapshot_count
FROM numbered GROUP BY exhibition_id, version_no, price_min, price_max
