SELECT order_id, customer_id, customer_unique_id, customer_zip_code_prefix
FROM market_orders LEFT JOIN customers USING (customer_id)
