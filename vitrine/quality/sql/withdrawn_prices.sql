WITH flagged AS (
    SELECT exhibition_id, sales_price,
        list_min([o.price FOR o IN prices_raw IF o.price > 0]) AS current_min,
        len([o FOR o IN prices_raw IF o.price = sales_price
            AND [o.seat_grade, o.name, o.type] IS NOT DISTINCT FROM [seat_grade_name, price_grade_name, price_type_name]
        ]) = 0 AS is_withdrawn
    FROM raw_exhibitions JOIN raw_exhibition_prices USING (exhibition_id)
    WHERE is_active AND prices_raw IS NOT NULL AND sales_price > 0
)
SELECT exhibition_id, count(*) AS paid_rows, count(*) FILTER (is_withdrawn) AS withdrawn_rows,
    min(sales_price) AS table_min, current_min, (min(sales_price) < current_min) IS TRUE AS understated
FROM flagged GROUP BY exhibition_id, current_min HAVING withdrawn_rows > 0
