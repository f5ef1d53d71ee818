SELECT order_id, order_item_id, price, freight_value FROM typed_items
