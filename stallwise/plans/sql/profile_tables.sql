WITH counts AS (
    SELECT 'market_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM market_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM order_items
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM order_reviews
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM products
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM sellers
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM geolocation
    UNION ALL BY NAME
    SELECT 'product_translation' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM product_translation
)
SELECT table_name, column_name, (ordinal_position - 1)::INT AS column_no,
       if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type,
       row_count, non_null_count, row_count - non_null_count AS null_count
FROM counts UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
JOIN information_schema.columns USING (table_name, column_name)
