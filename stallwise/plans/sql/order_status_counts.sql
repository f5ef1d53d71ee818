SELECT order_status, count(*) AS fact_rows FROM fact WHERE order_status IS NOT NULL GROUP BY ALL
