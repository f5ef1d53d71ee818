SELECT * RENAME (geolocation_lat AS lat, geolocation_lng AS lng) FROM {order_locations}
