SELECT order_id,
       ['Madrugrada', 'Mañana', 'Tarde', 'Noche'][abs(hour(order_purchase_timestamp) - 1) // 6 + 1]
           AS purchase_daypart,
       ['Madrugrada', 'Mañana', 'Tarde', 'Noche'][abs(hour(order_delivered_customer_date) - 1) // 6 + 1]
           AS delivery_daypart
FROM typed_orders
