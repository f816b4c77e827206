-- uses: priced_history, listing_segments
WITH months AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_start, location, list_sort(flatten(list(paid))) AS prices
    FROM priced_history JOIN listing_segments USING (exhibition_id) GROUP BY ALL
)
SELECT month_start, location, len(prices) AS price_count,
    prices[(10 * price_count + 99) // 100] AS p10,
    prices[(50 * price_count + 99) // 100] AS p50,
    prices[(90 * price_count + 99) // 100] AS p90
FROM months WHERE price_count > 0
