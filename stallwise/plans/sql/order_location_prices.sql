SELECT order_id, customer_id, customer_unique_id, customer_zip_code_prefix,
       geolocation_lat, geolocation_lng, price, freight_value
FROM locations LEFT JOIN typed_items USING (order_id)
