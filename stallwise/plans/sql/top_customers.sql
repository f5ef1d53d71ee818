SELECT *, row_number() OVER (ORDER BY fact_rows DESC, customer_id)::INT AS rank_no
FROM {customer_order_counts}
QUALIFY rank_no <= 10
