SELECT customer_id, count(*) AS fact_rows FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL
