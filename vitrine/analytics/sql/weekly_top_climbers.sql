-- uses: listing_segments
WITH weeks AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start, location, exhibition_id,
        arg_min(week_rank, snapshot_date) AS first_rank, arg_max(week_rank, snapshot_date) AS last_rank
    FROM raw_exhibition_history JOIN listing_segments USING (exhibition_id)
    WHERE week_rank IS NOT NULL GROUP BY ALL
)
SELECT week_start, location,
    row_number() OVER (PARTITION BY week_start, location ORDER BY rank_gain DESC, last_rank, exhibition_id)::INT AS position,
    exhibition_id, first_rank, last_rank, rank_gain
FROM (SELECT *, first_rank::BIGINT - last_rank AS rank_gain FROM weeks)
WHERE rank_gain > 0 QUALIFY position <= 5
