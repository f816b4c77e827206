-- uses: feed_records
SELECT run_id, request_key AS place_code, if(m['placeAddress'] IS NULL, '', m['placeAddress'].text) AS address,
    m['latitude'].measure AS latitude, m['longitude'].measure AS longitude
FROM feed_records WHERE feed = 'place'
