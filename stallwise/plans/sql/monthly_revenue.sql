WITH months AS (
    SELECT year(order_purchase_timestamp)::INT AS purchase_year,
           month(order_purchase_timestamp)::INT AS purchase_month,
           count(DISTINCT order_id) AS order_count, count(*) AS item_count,
           coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue,
           coalesce(sum(freight_value), 0)::DECIMAL(22, 2) AS freight
    FROM filled_orders JOIN typed_items USING (order_id)
    WHERE year(order_purchase_timestamp) > 2016
    GROUP BY ALL
)
SELECT months.*, earlier.revenue AS revenue_year_before
FROM months
LEFT JOIN months AS earlier
    ON earlier.purchase_year = months.purchase_year - 1 AND earlier.purchase_month = months.purchase_month
