-- uses: priced_history, stage_stats, rated_stats
SELECT h.exhibition_id, h.snapshot_date, week_rank, price_min, s.snapshot_date AS stats_date,
    (h.snapshot_date - s.snapshot_date)::INT AS stats_age_days, top_age_group, gender_dominant
FROM priced_history h
ASOF LEFT JOIN (FROM stage_stats SEMI JOIN rated_stats USING (exhibition_id, snapshot_date)) s
    ON s.exhibition_id = h.exhibition_id AND s.snapshot_date <= h.snapshot_date
