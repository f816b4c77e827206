-- uses: incoming=crawled_rows, merged_footprints
FROM merged_footprints
