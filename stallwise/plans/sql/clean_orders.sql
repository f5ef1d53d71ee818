SELECT * FROM filled_orders
