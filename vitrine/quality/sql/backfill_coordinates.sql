SELECT own.exhibition_id, coalesce(donor.latitude, own.latitude) AS latitude,
    coalesce(donor.longitude, own.longitude) AS longitude, donor.exhibition_id AS source_id
FROM raw_exhibitions own
LEFT JOIN (
    SELECT * FROM raw_exhibitions WHERE venue != '' AND latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY venue ORDER BY crawled_at DESC, exhibition_id) = 1
) donor ON donor.venue = own.venue AND own.latitude + own.longitude IS NULL
