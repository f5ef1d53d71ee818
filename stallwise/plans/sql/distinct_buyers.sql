SELECT customer_state AS state, strftime(order_purchase_timestamp, '%Y%m') AS year_month,
       count(*) AS order_count, count(DISTINCT customer_unique_id) AS buyer_count
FROM typed_orders JOIN customers USING (customer_id)
WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
