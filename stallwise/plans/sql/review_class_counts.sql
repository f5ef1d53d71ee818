SELECT *, fact_rows / sum(fact_rows) OVER () AS share,
       row_number() OVER (ORDER BY fact_rows DESC, review_class)::INT AS rank_no
FROM (SELECT review_class, count(*) AS fact_rows FROM fact GROUP BY ALL)
