SELECT order_id, order_item_id, review_id, payment_sequential, category, price, order_purchase_timestamp,
       year(order_purchase_timestamp)::INT AS purchase_year,
       monthname(order_purchase_timestamp) AS month_name,
       dayname(order_purchase_timestamp) AS weekday_name
FROM fact
WHERE year(order_purchase_timestamp) > 2016
