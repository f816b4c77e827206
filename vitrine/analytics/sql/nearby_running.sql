-- uses: running_listings, spot_distances
WITH running AS (SELECT exhibition_id, spot FROM running_listings JOIN spots USING (latitude, longitude))
SELECT own.exhibition_id,
    row_number() OVER (PARTITION BY own.exhibition_id ORDER BY round(metres), near.exhibition_id)::INT AS position,
    near.exhibition_id AS neighbor_id, round(metres)::INT AS distance_m
FROM running own JOIN spot_distances USING (spot) JOIN running near ON near.spot = other
WHERE round(metres) BETWEEN 1 AND 1000 QUALIFY position <= 3
