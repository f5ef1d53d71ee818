SELECT * FROM filled_products
