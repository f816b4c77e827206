-- uses: waiting_listings
SELECT * EXCLUDE (seq, run_id, as_of, run_ts)
    REPLACE (first_value(longitude) OVER versions AS longitude, first_value(latitude) OVER versions AS latitude)
FROM (FROM raw_exhibitions UNION ALL BY NAME FROM waiting_listings)
WINDOW versions AS (PARTITION BY exhibition_id ORDER BY run_ts NULLS FIRST, run_id)
QUALIFY lead(exhibition_id) OVER versions IS NULL
