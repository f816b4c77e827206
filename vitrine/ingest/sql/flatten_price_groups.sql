-- uses: stated_options
SELECT * EXCLUDE (name) FROM stated_options
