-- uses: audience=latest_staged_stats, running_with_audience
SELECT * FROM running_with_audience ORDER BY days_remaining, week_rank, exhibition_id
