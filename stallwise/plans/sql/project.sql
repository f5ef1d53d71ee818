SELECT order_id, order_item_id, product_id, price FROM typed_items
