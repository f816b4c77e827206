-- uses: completed_options
SELECT * EXCLUDE (name) FROM completed_options
