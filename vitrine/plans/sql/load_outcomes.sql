-- What loading `incoming` reports.
-- uses: loaded_runs
WITH loaded AS (
    SELECT * FROM incoming JOIN loaded_runs USING (run_id, run_ts)
), active_after AS (
    SELECT exhibition_id, 0 AS run_no FROM raw_exhibitions WHERE is_active
    UNION ALL SELECT exhibition_id, run_no FROM loaded WHERE part = 'listing' AND is_active
), missed AS (
    SELECT exhibition_id, run_no + 1 AS run_no FROM active_after
    EXCEPT SELECT exhibition_id, run_no FROM loaded WHERE part = 'listing'
)
SELECT r.run_id, r.as_of, if(count(l.run_id) > 0, 'loaded', 'refused') AS outcome,
    count(*) FILTER (l.part = 'listing') AS listings,
    count(DISTINCT [l.exhibition_id, l.seat_grade, l.price_grade, l.price_type_code]) FILTER (l.part = 'price') AS prices,
    count(DISTINCT l.exhibition_id) FILTER (l.part = 'stats') AS stats,
    listings AS history,
    (SELECT count(*) FROM missed JOIN loaded_runs USING (run_no) WHERE run_id = r.run_id) AS deactivated
FROM incoming r LEFT JOIN loaded l ON l.run_id = r.run_id
WHERE r.part = 'run'
GROUP BY r.run_id, r.as_of
