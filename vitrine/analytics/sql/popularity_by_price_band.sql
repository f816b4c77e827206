-- uses: mart_price
SELECT price_range, count(*) AS listing_count, count(week_rank) AS ranked_count,
    count(*) FILTER (has_discount) AS discount_count, median(week_rank) AS median_week_rank,
    max(max_discount_rate) AS max_discount_rate,
    ifnull((list(exhibition_id ORDER BY week_rank, exhibition_id) FILTER (week_rank IS NOT NULL))[:5], []) AS top_ids
FROM mart_price GROUP BY ALL
