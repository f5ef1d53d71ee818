WITH cells AS (
    SELECT 'market_orders' AS table_name, column_name, raw_value
    FROM market_orders UNPIVOT (raw_value FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
    UNION ALL
    SELECT 'order_items', column_name, raw_value
    FROM order_items UNPIVOT (raw_value FOR column_name IN (shipping_limit_date, price, freight_value))
    UNION ALL
    SELECT 'payments', column_name, raw_value
    FROM payments UNPIVOT (raw_value FOR column_name IN (payment_value))
    UNION ALL
    SELECT 'order_reviews', column_name, raw_value
    FROM order_reviews UNPIVOT (raw_value FOR column_name IN (review_score, review_creation_date))
    UNION ALL
    SELECT 'products', column_name, raw_value
    FROM products UNPIVOT (raw_value FOR column_name IN (COLUMNS('_(lenght|qty|g|cm)$')))
    UNION ALL
    SELECT 'geolocation', column_name, raw_value
    FROM geolocation UNPIVOT (raw_value FOR column_name IN (geolocation_lat, geolocation_lng))
)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM cells
WHERE CASE WHEN regexp_matches(column_name, '_(timestamp|at|date)$')
           THEN strftime(TRY_CAST(raw_value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM raw_value
                OR length(raw_value) <> 19 OR raw_value LIKE '0000%'
           ELSE NOT regexp_full_match(raw_value, '-?\d{1,9}(\.\d+)?') END
GROUP BY ALL
