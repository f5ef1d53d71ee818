WITH with_items AS (SELECT * FROM market_orders JOIN order_items USING (order_id)),
with_sellers AS (SELECT * FROM with_items JOIN sellers USING (seller_id)),
with_products AS (SELECT * FROM with_sellers JOIN filled_products USING (product_id)),
with_reviews AS (SELECT * FROM with_products JOIN order_reviews USING (order_id)),
translated AS (SELECT * FROM with_reviews JOIN product_translation USING (product_category_name)),
steps(step_no, table_name, row_count, order_count) AS (
    SELECT 0, 'market_orders', count(*), count(DISTINCT order_id) FROM market_orders
    UNION ALL SELECT 1, 'order_items', count(*), count(DISTINCT order_id) FROM with_items
    UNION ALL SELECT 2, 'sellers', count(*), count(DISTINCT order_id) FROM with_sellers
    UNION ALL SELECT 3, 'products', count(*), count(DISTINCT order_id) FROM with_products
    UNION ALL SELECT 4, 'order_reviews', count(*), count(DISTINCT order_id) FROM with_reviews
    UNION ALL SELECT 5, 'product_translation', count(*), count(DISTINCT order_id) FROM translated
    UNION ALL SELECT 6, 'payments', count(*), count(DISTINCT order_id) FROM fact
)
SELECT *, coalesce(lag(order_count) OVER (ORDER BY step_no) - order_count, 0) AS orders_lost
FROM steps
