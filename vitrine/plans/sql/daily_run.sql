-- uses: incoming=crawled_rows, load_outcomes
FROM load_outcomes
