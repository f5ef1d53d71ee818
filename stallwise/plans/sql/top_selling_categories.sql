SELECT * FROM {category_sales_counts} WHERE rank_no <= 10
