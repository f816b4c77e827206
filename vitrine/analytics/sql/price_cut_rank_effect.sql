-- uses: priced_history
WITH cuts AS (
    SELECT exhibition_id, snapshot_date AS cut_date,
        lag(price_min) OVER (PARTITION BY exhibition_id ORDER BY snapshot_date) AS old_price, price_min AS new_price
    FROM priced_history WHERE price_min IS NOT NULL QUALIFY new_price < old_price
)
SELECT exhibition_id, cut_date, old_price, new_price,
    count(day_rank) FILTER (snapshot_date - cut_date BETWEEN -7 AND -1) AS days_before,
    avg(day_rank) FILTER (snapshot_date - cut_date BETWEEN -7 AND -1) AS mean_rank_before,
    count(day_rank) FILTER (snapshot_date - cut_date BETWEEN 0 AND 6) AS days_after,
    avg(day_rank) FILTER (snapshot_date - cut_date BETWEEN 0 AND 6) AS mean_rank_after
FROM cuts JOIN raw_exhibition_history USING (exhibition_id) GROUP BY ALL
