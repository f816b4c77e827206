-- uses: stage_stats
WITH used AS (
    SELECT *, top_age_group != lag(top_age_group) OVER (PARTITION BY exhibition_id ORDER BY snapshot_date) AS has_changed
    FROM stage_stats
    SEMI JOIN (FROM raw_exhibition_stats WHERE list_count([*COLUMNS('^age')]) > 0) USING (exhibition_id, snapshot_date)
), spans AS (
    SELECT exhibition_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        count(*) FILTER (has_changed) AS leader_changes
    FROM used GROUP BY ALL HAVING count(*) > 1
)
SELECT s.exhibition_id, first_date, last_date, a.top_age_group AS first_top_age, z.top_age_group AS last_top_age,
    (0.5 * (abs(z.age10_rate - a.age10_rate) + abs(z.age20_rate - a.age20_rate) + abs(z.age30_rate - a.age30_rate)
        + abs(z.age40_rate - a.age40_rate) + abs(z.age50_rate - a.age50_rate)))::DECIMAL(7, 3) AS age_shift,
    (z.female_rate - a.female_rate)::DECIMAL(6, 2) AS female_change, leader_changes
FROM spans s
JOIN used a ON a.exhibition_id = s.exhibition_id AND a.snapshot_date = first_date
JOIN used z ON z.exhibition_id = s.exhibition_id AND z.snapshot_date = last_date
