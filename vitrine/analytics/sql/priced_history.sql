SELECT *, [o.price FOR o IN prices_raw IF o.price > 0] AS paid, list_min(paid) AS price_min, list_max(paid) AS price_max
FROM raw_exhibition_history
