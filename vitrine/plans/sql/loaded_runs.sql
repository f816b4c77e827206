-- The runs of `incoming` that have listings, numbered in load order.
SELECT run_id, run_ts, row_number() OVER (ORDER BY run_ts, run_id) AS run_no
FROM incoming WHERE part = 'listing' GROUP BY run_id, run_ts
