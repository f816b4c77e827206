-- The audience mart, computed afresh with the merged stats in place of the stored ones.
-- uses: raw_exhibition_stats=upsert_stats_snapshots, mart_age_gender
FROM mart_age_gender
