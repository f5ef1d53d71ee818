SELECT product_id, coalesce(product_category_name, 'otros') AS product_category_name,
       products.product_category_name IS NULL AS is_filled
FROM products
