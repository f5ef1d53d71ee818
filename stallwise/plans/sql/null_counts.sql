WITH counts AS (
    SELECT 'market_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM typed_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM typed_items
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM typed_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM typed_reviews
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM typed_products
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM sellers
    UNION ALL BY NAME
    SELECT 'geolocation' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM typed_points
    UNION ALL BY NAME
    SELECT 'product_translation' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM product_translation
)
SELECT table_name, column_name, row_count - non_null_count AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM counts UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
