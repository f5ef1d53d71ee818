WITH charges AS (
    SELECT order_id, sum(price + freight_value) AS total, count(*) - count(price + freight_value) AS unknown
    FROM typed_items
    GROUP BY ALL
),
receipts AS (
    SELECT order_id, sum(payment_value) AS total, count(*) - count(payment_value) AS unknown
    FROM typed_payments
    GROUP BY ALL
)
SELECT order_id, coalesce(charges.total, 0)::DECIMAL(22, 2) AS charged,
       coalesce(receipts.total, 0)::DECIMAL(22, 2) AS paid,
       CASE WHEN receipts.unknown IS NULL THEN 'unpaid'
            WHEN charges.unknown IS NULL THEN 'no_items'
            WHEN charges.unknown + receipts.unknown > 0 THEN 'unknown_amount'
            WHEN paid < charged THEN 'underpaid'
            WHEN paid > charged THEN 'overpaid' END AS finding
FROM charges FULL JOIN receipts USING (order_id)
WHERE finding IS NOT NULL
