-- uses: incoming=parsed_rows, load_outcomes
FROM load_outcomes
