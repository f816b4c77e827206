WITH kept AS (
    SELECT * FROM batch_listings WHERE exhibition_id != ''
    QUALIFY seq = max(seq) OVER (PARTITION BY run_id, exhibition_id)
)
SELECT run_id, if(location != '', location, '기타') AS location, count(*) AS listing_count
FROM kept GROUP BY ALL ORDER BY 1, 3 DESC, 2
