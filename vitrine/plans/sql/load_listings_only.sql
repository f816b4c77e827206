-- uses: incoming=parsed_rows, merged_counts
SELECT * REPLACE (
    (SELECT count(*) FROM raw_exhibition_prices) AS prices,
    (SELECT count(*) FROM raw_exhibition_stats) AS stats_records
)
FROM merged_counts
