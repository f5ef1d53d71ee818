SELECT customer_state AS state, count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count, avg(review_score) AS mean_score
FROM fact JOIN customers USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY ALL
