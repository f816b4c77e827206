SELECT row_number() OVER (ORDER BY week_rank, exhibition_id)::INT AS position, exhibition_id, title, week_rank
FROM raw_exhibitions WHERE is_active AND week_rank IS NOT NULL QUALIFY position <= 5
