SELECT *, item_count / sum(item_count) OVER (PARTITION BY customer_state) AS demand_share
FROM (
    SELECT seller_state, customer_state, count(*) AS item_count,
           coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue, avg(freight_value) AS mean_freight
    FROM typed_items
    JOIN sellers USING (seller_id)
    JOIN market_orders USING (order_id)
    JOIN customers USING (customer_id)
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
)
