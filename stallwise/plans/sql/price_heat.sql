SELECT lat, lng, avg(price) AS mean_price
FROM markers JOIN typed_items USING (order_id)
WHERE price IS NOT NULL
GROUP BY ALL
