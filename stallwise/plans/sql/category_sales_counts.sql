SELECT *, row_number() OVER (ORDER BY fact_rows DESC, category)::INT AS rank_no
FROM (SELECT category, count(*) AS fact_rows FROM fact WHERE category IS NOT NULL GROUP BY ALL)
