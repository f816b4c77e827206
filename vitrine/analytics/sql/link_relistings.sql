-- uses: stage_listings
WITH RECURSIVE keyed AS (
    SELECT exhibition_id, unnest([
        'title ' || nullif(translate(regexp_replace(title_cleaned, '[\s\v\x{3000}]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'poster ' || nullif(image_url, '')
    ]) AS key
    FROM stage_listings
), reached(origin, exhibition_id) AS (
    SELECT exhibition_id, exhibition_id FROM raw_exhibitions
    UNION
    SELECT origin, other.exhibition_id
    FROM reached JOIN keyed USING (exhibition_id) JOIN keyed other USING (key) WHERE other.exhibition_id > origin
)
SELECT exhibition_id, show_id, count(*) OVER whole AS show_size,
    min(start_date) OVER whole AS first_start, max(end_date) OVER whole AS last_end
FROM raw_exhibitions JOIN (SELECT exhibition_id, min(origin) AS show_id FROM reached GROUP BY ALL) USING (exhibition_id)
WINDOW whole AS (PARTITION BY show_id)
