SELECT *, order_count / max(order_count) OVER (PARTITION BY year_month) AS intensity
FROM (
    SELECT strftime(order_purchase_timestamp, '%Y%m') AS year_month, lat, lng, count(*) AS order_count
    FROM markers
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
