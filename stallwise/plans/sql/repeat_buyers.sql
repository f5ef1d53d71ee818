SELECT *, row_number() OVER (ORDER BY order_count DESC, customer_unique_id) AS rank_no
FROM (
    SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS account_count,
           min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
           coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
    FROM typed_orders JOIN customers USING (customer_id) LEFT JOIN typed_items USING (order_id)
    GROUP BY ALL
)
WHERE customer_unique_id IS NOT NULL AND order_count >= 2
