WITH cells AS (
    SELECT file_row, unnest([
        {name: 'customer_id', missing: given.customer_id IS NULL,
         known: filled.customer_id IS NOT NULL, early: false},
        {name: 'order_status', missing: given.order_status IS NULL,
         known: filled.order_status IS NOT NULL, early: false},
        {name: 'order_purchase_timestamp', missing: given.order_purchase_timestamp IS NULL,
         known: filled.order_purchase_timestamp IS NOT NULL,
         early: filled.order_purchase_timestamp < filled.order_purchase_timestamp},
        {name: 'order_approved_at', missing: given.order_approved_at IS NULL,
         known: filled.order_approved_at IS NOT NULL,
         early: filled.order_approved_at < filled.order_purchase_timestamp},
        {name: 'order_delivered_carrier_date', missing: given.order_delivered_carrier_date IS NULL,
         known: filled.order_delivered_carrier_date IS NOT NULL,
         early: filled.order_delivered_carrier_date < filled.order_purchase_timestamp},
        {name: 'order_delivered_customer_date', missing: given.order_delivered_customer_date IS NULL,
         known: filled.order_delivered_customer_date IS NOT NULL,
         early: filled.order_delivered_customer_date < filled.order_purchase_timestamp},
        {name: 'order_estimated_delivery_date', missing: given.order_estimated_delivery_date IS NULL,
         known: filled.order_estimated_delivery_date IS NOT NULL,
         early: filled.order_estimated_delivery_date < filled.order_purchase_timestamp}
    ], recursive := true)
    FROM typed_orders AS given JOIN filled_orders AS filled USING (file_row)
),
gaps AS (
    SELECT *, count(*) FILTER (NOT missing) OVER (PARTITION BY name ORDER BY file_row) AS gap_no FROM cells
),
measured AS (
    SELECT *, count(*) FILTER (missing) OVER (PARTITION BY name, gap_no) AS gap_length FROM gaps
)
SELECT name AS column_name, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (missing AND known) AS filled_count, max(gap_length) AS longest_gap,
       count(*) FILTER (missing AND early) AS before_purchase_count
FROM measured
GROUP BY ALL
