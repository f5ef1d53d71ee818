SELECT order_id, lat, lng FROM markers
