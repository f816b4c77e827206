SELECT DISTINCT * EXCLUDE (body), (http_status < 400) IS NOT TRUE AS failed
FROM detail_responses WHERE landed_at <= fetched_at + INTERVAL 24 HOUR
