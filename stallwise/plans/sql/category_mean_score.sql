SELECT *, row_number() OVER (ORDER BY mean_score DESC NULLS LAST, category)::INT AS rank_no
FROM (SELECT category, avg(review_score) AS mean_score FROM fact WHERE category IS NOT NULL GROUP BY ALL)
