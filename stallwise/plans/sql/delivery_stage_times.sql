SELECT year_month, stage, count(*) FILTER (seconds >= 0) AS order_count,
       avg(seconds) FILTER (seconds >= 0) AS mean_seconds,
       count(*) FILTER (seconds < 0) AS negative_count
FROM (
    SELECT strftime(order_purchase_timestamp, '%Y%m') AS year_month,
           unnest(['approval', 'handover', 'transit']) AS stage,
           unnest([
               date_diff('second', order_purchase_timestamp, order_approved_at),
               date_diff('second', order_approved_at, order_delivered_carrier_date),
               date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
           ]) AS seconds
    FROM typed_orders
)
WHERE year_month IS NOT NULL AND seconds IS NOT NULL
GROUP BY ALL
