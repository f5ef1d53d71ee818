WITH links(from_table, to_table, key_name) AS (
    VALUES ('market_orders', 'customers', 'customer'),
           ('market_orders', 'order_items', 'order'), ('order_items', 'market_orders', 'order'),
           ('market_orders', 'order_reviews', 'order'), ('order_reviews', 'market_orders', 'order'),
           ('market_orders', 'payments', 'order'), ('payments', 'market_orders', 'order'),
           ('order_items', 'products', 'product'), ('order_items', 'sellers', 'seller'),
           ('products', 'product_translation', 'category'), ('customers', 'geolocation', 'zip')
),
keys(table_name, key_name, key_value) AS (
    SELECT 'market_orders', 'customer', customer_id FROM market_orders
    UNION ALL SELECT 'customers', 'customer', customer_id FROM customers
    UNION ALL SELECT 'market_orders', 'order', order_id FROM market_orders
    UNION ALL SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'payments', 'order', order_id FROM payments
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM sellers
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL SELECT 'product_translation', 'category', product_category_name FROM product_translation
    UNION ALL SELECT 'customers', 'zip', customer_zip_code_prefix FROM customers
    UNION ALL SELECT 'geolocation', 'zip', geolocation_zip_code_prefix FROM geolocation
),
partners AS (
    SELECT table_name AS to_table, key_name, key_value, count(*) AS matches FROM keys GROUP BY ALL
)
SELECT from_table, to_table, count(is_row) AS row_count,
       count(is_row) - count(key_value) AS null_keys,
       count(key_value) - count(matches) AS unmatched_rows,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows,
       coalesce(max(matches), 0) AS max_matches
FROM links
LEFT JOIN (SELECT table_name AS from_table, key_name, key_value, true AS is_row FROM keys)
    USING (from_table, key_name)
LEFT JOIN partners USING (to_table, key_name, key_value)
GROUP BY ALL
