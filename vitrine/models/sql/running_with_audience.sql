-- Running listings with each of their rows in `audience`.
-- uses: stage_listings
SELECT
    exhibition_id, title_cleaned AS title, venue, location, address, latitude, longitude, start_date, end_date,
    days_remaining, hours, age_limit, category, genre, week_rank, day_rank, month_rank, rank_text,
    price_min, price_max, price_options_count, has_discount, COLUMNS('_rate$'), top_age_group, gender_dominant,
    image_url, detail_url, notice, stage_listings.crawled_at, snapshot_date
FROM stage_listings LEFT JOIN audience USING (exhibition_id)
WHERE is_currently_on
