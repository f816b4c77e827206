SELECT * FROM raw_exhibitions WHERE is_active AND DATE '2026-06-15' BETWEEN start_date AND end_date
