SELECT *, concat(recency_score, frequency_score, value_score) AS segment
FROM (
    SELECT customer_unique_id, (max(last_day) OVER () - last_day)::INT AS recency_days, order_count, revenue,
           (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS value_score
    FROM (
        SELECT customer_unique_id, max(order_purchase_timestamp)::DATE AS last_day,
               count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
        FROM typed_orders JOIN customers USING (customer_id) LEFT JOIN typed_items USING (order_id)
        WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        GROUP BY ALL
    )
)
