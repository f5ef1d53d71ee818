SELECT *, row_number() OVER (ORDER BY fact_rows DESC, seller_id)::INT AS rank_no
FROM (SELECT seller_id, count(*) AS fact_rows FROM fact GROUP BY ALL)
QUALIFY rank_no <= 10
