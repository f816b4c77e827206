-- uses: incoming=parsed_rows, merged_footprints
FROM merged_footprints
