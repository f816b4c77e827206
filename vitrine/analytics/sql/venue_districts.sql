-- uses: spot_distances
WITH RECURSIVE reached(origin, spot) AS (
    SELECT spot, spot FROM spots
    UNION
    SELECT origin, other FROM reached JOIN spot_distances USING (spot) WHERE metres <= 200 AND other > origin
)
SELECT latitude, longitude, listing_count, district_id, count(*) OVER district AS district_spots,
    sum(listing_count) OVER district::BIGINT AS district_listings
FROM spots JOIN (SELECT spot, min(origin) AS district_id FROM reached GROUP BY spot) USING (spot)
WINDOW district AS (PARTITION BY district_id)
