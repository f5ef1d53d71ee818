SELECT *, review_count / sum(review_count) OVER (PARTITION BY outcome) AS share
FROM (
    SELECT CASE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
                WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END AS outcome,
           review_class, count(*) AS review_count
    FROM filled_reviews JOIN typed_orders USING (order_id)
    GROUP BY ALL
)
