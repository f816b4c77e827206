-- A quotient n / d of whole numbers rounds exactly as (2n + d) // 2d.
-- uses: priced_history
WITH drops AS (
    SELECT h.exhibition_id, h.snapshot_date, h.price_min AS new_low, min(o.price_min) AS previous_low,
        first(o.snapshot_date ORDER BY o.price_min, o.snapshot_date) AS previous_low_date
    FROM priced_history h JOIN priced_history o ON o.exhibition_id = h.exhibition_id AND o.snapshot_date < h.snapshot_date
    GROUP BY ALL HAVING new_low < previous_low
)
SELECT *,
    (((2000::BIGINT * (previous_low - new_low) + previous_low) // (2::BIGINT * previous_low)) * 0.1)::DECIMAL(4, 1)
        AS drop_pct
FROM drops
