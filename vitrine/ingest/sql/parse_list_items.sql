-- uses: feed_records
SELECT
    run_id, m['goodsCode'].id AS exhibition_id, place[1] AS list_id, place[2]::INT AS page_no, place[3]::INT AS position,
    if(m['goodsName'] IS NULL, '', m['goodsName'].text) AS title,
    if(m['venueName'] IS NULL, '', m['venueName'].text) AS venue,
    nullif(m['regionName'].text, '') AS location,
    coalesce(m['imageUrl'].url, m['posterImageUrl'].url) AS image_url,
    'https://tickets.example/contents/' || exhibition_id AS detail_url,
    m['startDate'].day AS start_date,
    m['endDate'].day AS end_date,
    '주간 ' || nullif(m['weekRank'].rank, 0) || '위' AS rank,
    if(m['ageLimit'] IS NULL, '', m['ageLimit'].text) AS age_limit,
    if(m['subCategoryName'] IS NULL, '', m['subCategoryName'].text) AS category
FROM feed_records
WHERE feed = 'list' AND exhibition_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, exhibition_id ORDER BY place) = 1
