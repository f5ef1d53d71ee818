SELECT *, row_number() OVER (ORDER BY customer_count DESC, state)::INT AS rank_no
FROM (SELECT customer_state AS state, count(*) AS customer_count FROM customers GROUP BY ALL)
WHERE state IS NOT NULL
