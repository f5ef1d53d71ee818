SELECT 'top_customers' AS report, customer_id AS label, fact_rows::DOUBLE AS measure FROM {top_customers}
UNION ALL SELECT 'top_sellers', seller_id, fact_rows FROM {top_sellers}
UNION ALL SELECT 'order_status_counts', order_status, fact_rows FROM {order_status_counts}
UNION ALL SELECT 'review_class_counts', review_class, fact_rows FROM {review_class_counts}
UNION ALL SELECT 'category_mean_score', category, mean_score FROM {category_mean_score}
UNION ALL SELECT 'top_rated_categories', category, mean_score FROM {top_rated_categories}
UNION ALL SELECT 'category_sales_counts', category, fact_rows FROM {category_sales_counts}
UNION ALL SELECT 'top_selling_categories', category, fact_rows FROM {top_selling_categories}
UNION ALL SELECT 'monthly_sales', (purchase_year * 100 + purchase_month)::VARCHAR, fact_rows FROM {monthly_sales}
UNION ALL SELECT 'weekday_sales', weekday_name, fact_rows FROM {weekday_sales}
UNION ALL SELECT 'weekday_orders', weekday_no::VARCHAR, order_count FROM {weekday_orders}
UNION ALL SELECT 'daypart_orders', daypart, order_count FROM {daypart_orders}
UNION ALL SELECT 'customers_per_state', state, customer_count FROM {customers_per_state}
UNION ALL SELECT 'sellers_per_state', state, seller_count FROM {sellers_per_state}
UNION ALL SELECT 'payment_type_counts', payment_type, payment_count FROM {payment_type_counts}
