SELECT state, count(*) AS order_count, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
       count(*) FILTER (seconds < 0) AS negative_count
FROM (
    SELECT customer_state AS state,
           date_diff('second', order_purchase_timestamp, order_delivered_customer_date)::DOUBLE AS seconds
    FROM typed_orders JOIN customers USING (customer_id)
)
WHERE state IS NOT NULL AND seconds IS NOT NULL
GROUP BY ALL
