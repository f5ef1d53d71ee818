SELECT (isodow(order_purchase_timestamp) - 1)::INT AS weekday_no,
       dayname(order_purchase_timestamp) AS weekday_name, count(*) AS fact_rows
FROM fact
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
