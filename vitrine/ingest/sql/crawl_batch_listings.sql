-- uses: landed_items, parse_summaries, parse_places, option_arrays, region_rules
WITH joined AS (
    SELECT run_id, exhibition_id,
        coalesce(nullif(s.title, ''), i.title) AS title,
        coalesce(nullif(s.venue, ''), i.venue) AS venue,
        i.location, address, longitude, latitude,
        coalesce(s.start_date, i.start_date) AS start_date,
        coalesce(s.end_date, i.end_date) AS end_date,
        hours,
        coalesce(nullif(s.age_limit, ''), i.age_limit) AS age_limit,
        coalesce(nullif(s.category, ''), i.category) AS category,
        genre, day_rank, week_rank, month_rank,
        coalesce(s.rank, i.rank) AS rank,
        coalesce(s.image_url, i.image_url) AS image_url,
        detail_url, notice, prices_raw, true AS is_active, run_ts AS crawled_at
    FROM landed_items i
    LEFT JOIN parse_summaries s USING (run_id, exhibition_id)
    LEFT JOIN (SELECT * FROM parse_places WHERE place_code != '') USING (run_id, place_code)
    LEFT JOIN option_arrays USING (run_id, exhibition_id)
)
SELECT * REPLACE (coalesce(
    if(address != '', (SELECT arg_min(region, precedence) FROM region_rules WHERE regexp_matches(address, pattern)), location),
    (SELECT arg_min(region, precedence) FROM region_rules WHERE regexp_matches(venue, pattern))
) AS location)
FROM joined
