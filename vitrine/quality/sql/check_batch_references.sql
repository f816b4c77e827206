-- uses: batch_rows, waiting_runs
WITH waiting AS (SELECT * FROM batch_rows JOIN waiting_runs USING (run_id) WHERE exhibition_id != '')
SELECT table_name, seq, run_id, exhibition_id
FROM waiting child ANTI JOIN raw_exhibitions USING (exhibition_id)
WHERE NOT EXISTS (
    FROM waiting parent
    WHERE parent.table_name = 'batch_listings' AND parent.exhibition_id = child.exhibition_id
        AND (parent.run_ts, parent.run_id) <= (child.run_ts, child.run_id)
)
