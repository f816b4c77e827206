WITH compared AS (
    SELECT h.exhibition_id, h.snapshot_date, h.week_rank,
        max(o.snapshot_date) FILTER (o.snapshot_date < h.snapshot_date) AS previous_date,
        arg_max(o.week_rank, o.snapshot_date) FILTER (o.snapshot_date < h.snapshot_date) AS previous_rank,
        min(o.week_rank) AS best_so_far,
        avg(o.week_rank) FILTER (o.snapshot_date >= h.snapshot_date - 6) AS mean_rank_7d
    FROM raw_exhibition_history h
    LEFT JOIN raw_exhibition_history o
        ON o.exhibition_id = h.exhibition_id AND o.snapshot_date <= h.snapshot_date AND o.week_rank IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (best_so_far, mean_rank_7d), previous_rank::BIGINT - week_rank AS rank_gain, best_so_far, mean_rank_7d
FROM compared
