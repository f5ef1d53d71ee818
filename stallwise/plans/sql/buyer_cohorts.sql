WITH purchases AS (
    SELECT customer_unique_id, order_purchase_timestamp AS bought,
           min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_bought
    FROM typed_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT *,
       buyer_count / first(buyer_count) OVER (PARTITION BY cohort ORDER BY months_later) AS retention
FROM (
    SELECT strftime(first_bought, '%Y%m') AS cohort,
           date_diff('month', first_bought, bought)::INT AS months_later,
           count(DISTINCT customer_unique_id) AS buyer_count
    FROM purchases
    GROUP BY ALL
)
