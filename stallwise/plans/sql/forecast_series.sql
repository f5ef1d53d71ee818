SELECT 'item_count' AS target, ds, coalesce(item_count, 0)::DOUBLE AS y, 1::BIGINT AS weight
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM item_days)
LEFT JOIN item_days USING (ds)
UNION ALL
SELECT 'day_of_month', ds, day(ds), item_count FROM item_days
