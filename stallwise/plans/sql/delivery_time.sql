SELECT order_id, order_item_id, review_id, payment_sequential,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS delivery_seconds
FROM fact
