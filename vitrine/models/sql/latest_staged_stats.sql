-- uses: stage_stats
SELECT * FROM stage_stats
WHERE snapshot_date <= DATE '2026-06-15'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY exhibition_id)
