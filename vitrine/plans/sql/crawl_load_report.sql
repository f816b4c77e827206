-- uses: incoming=first_crawl_rows, merged_counts
SELECT * FROM (
    SELECT 'count' AS section, unnest(range(1, 7))::INT AS position,
        unnest(['total', 'active', 'history', 'prices', 'stats_records', 'price_collected']) AS label,
        NULL::VARCHAR AS title,
        unnest([total, active, history, prices, stats_records, price_collected]) AS value
    FROM merged_counts
    UNION ALL
    SELECT 'region', row_number() OVER (ORDER BY count(*) DESC, location)::INT AS place, ifnull(location, '기타'), NULL, count(*)
    FROM merged_listings WHERE is_active GROUP BY location QUALIFY place <= 5
    UNION ALL
    SELECT 'weekly', row_number() OVER (ORDER BY week_rank, exhibition_id)::INT AS place, exhibition_id, title, week_rank
    FROM merged_listings WHERE is_active AND week_rank IS NOT NULL QUALIFY place <= 5
) WHERE EXISTS (FROM loaded_runs)
