WITH scored AS (
    SELECT category, order_id, review_id, review_score
    FROM fact
    WHERE category IS NOT NULL AND review_score IS NOT NULL
)
SELECT *
FROM (SELECT category, count(*) AS fact_rows, avg(review_score) AS fact_mean_score FROM scored GROUP BY ALL)
JOIN (
    SELECT category, count(*) AS review_count, avg(review_score) AS review_mean_score
    FROM (SELECT DISTINCT * FROM scored)
    GROUP BY ALL
) USING (category)
