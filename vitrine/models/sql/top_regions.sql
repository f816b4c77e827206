WITH sizes AS (SELECT location AS stored, count(*) AS listing_count FROM raw_exhibitions WHERE is_active GROUP BY ALL)
SELECT
    row_number() OVER (ORDER BY listing_count DESC, stored)::INT AS position,
    ifnull(stored, '기타') AS location,
    listing_count
FROM sizes QUALIFY position <= 5
