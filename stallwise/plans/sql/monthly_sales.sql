SELECT year(order_purchase_timestamp)::INT AS purchase_year,
       month(order_purchase_timestamp)::INT AS purchase_month,
       monthname(order_purchase_timestamp) AS month_name, count(*) AS fact_rows
FROM fact
WHERE year(order_purchase_timestamp) > 2016
GROUP BY ALL
