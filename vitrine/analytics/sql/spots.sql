SELECT latitude, longitude, count(*) AS listing_count, min(exhibition_id) AS spot
FROM raw_exhibitions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
