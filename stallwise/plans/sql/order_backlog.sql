WITH waits AS (
    SELECT customer_state AS state, order_purchase_timestamp::DATE AS opened,
           order_estimated_delivery_date::DATE AS promised,
           order_delivered_customer_date::DATE AS delivered,
           (SELECT max(order_purchase_timestamp)::DATE FROM typed_orders) AS last_day
    FROM typed_orders LEFT JOIN customers USING (customer_id)
    WHERE order_delivered_customer_date IS NOT NULL OR order_status IS NULL
       OR order_status NOT IN ('delivered', 'canceled', 'unavailable')
)
SELECT opened + waited::INT AS ds, state, count(*) AS open_orders,
       count(*) FILTER (promised <= opened + waited::INT) AS overdue_orders,
       max(waited)::INT AS oldest_days
FROM waits, unnest(range(least(delivered, last_day + 1) - opened)) AS days(waited)
GROUP BY 1, 2
