SELECT *, row_number() OVER (ORDER BY seller_count DESC, state)::INT AS rank_no
FROM (SELECT seller_state AS state, count(*) AS seller_count FROM sellers GROUP BY ALL)
WHERE state IS NOT NULL
