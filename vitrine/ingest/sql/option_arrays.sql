-- uses: completed_options
SELECT run_id, exhibition_id, list({
    'name': name, 'price': sales_price, 'type': price_type_name, 'seat_grade': seat_grade_name,
    'origin_price': origin_price, 'discount_rate': try_cast(discount_rate::VARCHAR AS DECIMAL(5, 2))
} ORDER BY option_no) AS prices_raw
FROM completed_options GROUP BY ALL
