-- uses: mark_inactive
SELECT exhibition_id, title, week_rank, end_date, m.updated_at AS missed_at, end_date < m.updated_at::DATE AS has_ended
FROM raw_exhibitions JOIN mark_inactive m USING (exhibition_id) WHERE deactivated
