SELECT *, fact_rows / sum(fact_rows) OVER (PARTITION BY state) AS share,
       row_number() OVER (PARTITION BY state ORDER BY fact_rows DESC, category)::INT AS rank_no
FROM (
    SELECT customer_state AS state, category, count(*) AS fact_rows
    FROM fact JOIN customers USING (customer_id)
    WHERE customer_state IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
