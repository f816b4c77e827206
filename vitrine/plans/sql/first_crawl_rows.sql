-- uses: crawled_rows
FROM crawled_rows QUALIFY rank() OVER (ORDER BY run_ts, run_id) = 1
