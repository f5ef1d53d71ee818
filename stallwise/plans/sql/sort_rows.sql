SELECT order_id,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS delivery_seconds
FROM typed_orders
ORDER BY delivery_seconds DESC NULLS LAST, order_id
