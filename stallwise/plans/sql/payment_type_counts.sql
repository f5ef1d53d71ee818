SELECT *, row_number() OVER (ORDER BY payment_count DESC, payment_type)::INT AS rank_no
FROM (SELECT payment_type, count(*) AS payment_count FROM payments GROUP BY ALL)
WHERE payment_type IS NOT NULL
