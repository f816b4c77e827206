-- The haversine distance between all spots that are within a hundredth of a degree of latitude.
-- uses: spots
SELECT a.spot, b.spot AS other, 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(a.latitude - b.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
))) AS metres
FROM spots a JOIN spots b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
