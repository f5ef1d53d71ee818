SELECT order_id, customer_id, customer_unique_id, customer_zip_code_prefix,
       geolocation_lat, geolocation_lng, geolocation_city
FROM locations
