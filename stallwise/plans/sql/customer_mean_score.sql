SELECT customer_id, avg(review_score) AS mean_score FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL
