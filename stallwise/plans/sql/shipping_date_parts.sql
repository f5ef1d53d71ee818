SELECT order_id, order_item_id, shipping_limit_date::DATE AS shipping_date,
       year(shipping_limit_date)::INT AS shipping_year,
       month(shipping_limit_date)::INT AS shipping_month,
       day(shipping_limit_date)::INT AS shipping_day
FROM typed_items
