SELECT order_id, customer_id,
       last_value(order_status IGNORE NULLS) OVER account AS order_status,
       last_value(order_purchase_timestamp IGNORE NULLS) OVER account AS order_purchase_timestamp
FROM typed_orders
WINDOW account AS (PARTITION BY customer_id ORDER BY file_row)
