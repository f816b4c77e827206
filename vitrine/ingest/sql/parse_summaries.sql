-- uses: feed_records, split_templates
SELECT
    r.run_id, exhibition_id,
    if(m['goodsName'] IS NULL, '', m['goodsName'].text) AS title,
    if(m['placeName'] IS NULL, '', m['placeName'].text) AS venue,
    if(m['genreSubName'] IS NULL, '', m['genreSubName'].text) AS category,
    if(m['genreName'] IS NULL, '', m['genreName'].text) AS genre,
    if(m['placeCode'] IS NULL, '', m['placeCode'].text) AS place_code,
    if(m['viewRateName'] IS NULL, '', m['viewRateName'].text) AS age_limit,
    coalesce(nullif(m['playTime'].text, ''), t.hours, if(m['playTime'] IS NULL, '', m['playTime'].text)) AS hours,
    m['playStartDate'].day AS start_date,
    m['playEndDate'].day AS end_date,
    coalesce(m['goodsLargeImageUrl'].url, m['goodsSmallImageUrl'].url) AS image_url,
    m['dayRank'].rank AS day_rank, m['weekRank'].rank AS week_rank, m['monthRank'].rank AS month_rank,
    nullif(concat_ws(' / ', '일간 ' || day_rank || '위', '주간 ' || week_rank || '위', '월간 ' || month_rank || '위'), '')
        AS rank,
    notice
FROM feed_records r JOIN split_templates t ON t.run_id = r.run_id AND exhibition_id = request_key
WHERE feed = 'summary'
