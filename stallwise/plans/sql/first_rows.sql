SELECT * FROM market_orders ORDER BY file_row LIMIT 10
