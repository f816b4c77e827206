-- uses: rated_stats, listing_segments
SELECT location, category, count(*) AS listing_count,
    sum(ifnull(COLUMNS('^age.*'), 0))::DOUBLE / count(*) AS '\0',
    sum(male_rate)::DOUBLE / count(male_rate) AS male_rate,
    sum(female_rate)::DOUBLE / count(female_rate) AS female_rate
FROM (FROM rated_stats QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY exhibition_id))
JOIN listing_segments USING (exhibition_id)
WHERE is_active GROUP BY ALL
