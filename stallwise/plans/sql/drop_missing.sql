SELECT * FROM {order_location_prices}
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND price IS NOT NULL
