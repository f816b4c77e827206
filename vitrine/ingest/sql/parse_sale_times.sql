-- uses: feed_records
SELECT run_id, request_key AS exhibition_id,
    m['saleOpenTime'].minute AS sale_opens_at, m['saleCloseTime'].minute AS sale_closes_at
FROM feed_records WHERE feed = 'summary'
