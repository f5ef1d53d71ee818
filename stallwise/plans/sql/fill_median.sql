SELECT product_id, filled.product_weight_g, filled.product_length_cm, filled.product_height_cm,
       filled.product_width_cm,
       (4 - list_count([given.product_weight_g, given.product_length_cm, given.product_height_cm,
                        given.product_width_cm]))::INT AS filled_count
FROM typed_products AS given JOIN filled_products AS filled USING (product_id)
