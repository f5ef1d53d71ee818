SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY year_month) AS share
FROM (
    SELECT strftime(order_purchase_timestamp, '%Y%m') AS year_month, payment_type,
           count(*) AS payment_count, coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS paid
    FROM typed_payments JOIN filled_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL AND payment_type IS NOT NULL
    GROUP BY ALL
)
