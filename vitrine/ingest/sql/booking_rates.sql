-- The audience rows of the landed crawls, without their payload text.
-- uses: feed_records, landed_items
SELECT r.run_id, exhibition_id,
    m['age10Rate'].measure AS age10_rate, m['age20Rate'].measure AS age20_rate, m['age30Rate'].measure AS age30_rate,
    m['age40Rate'].measure AS age40_rate, m['age50Rate'].measure AS age50_rate,
    m['maleRate'].measure AS male_rate, m['femaleRate'].measure AS female_rate
FROM graded_responses r
JOIN landed_items i ON i.run_id = r.run_id AND exhibition_id = r.request_key
LEFT JOIN feed_records a ON a.feed = 'booking' AND a.run_id = r.run_id AND a.request_key = r.request_key
WHERE r.feed = 'booking' AND is_chosen
