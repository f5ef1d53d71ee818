SELECT layer, row_count, coalesce(weight_sum, 0) AS weight_sum
FROM (
    SELECT 'price_heat' AS layer, count(*) AS row_count, sum(mean_price) AS weight_sum FROM {price_heat}
    UNION ALL SELECT 'order_heat', count(*), sum(order_count) FROM {order_heat}
    UNION ALL SELECT 'marker_clusters', count(*), sum(marker_count) FROM {marker_clusters}
    UNION ALL SELECT 'marker_points', count(*), count(*) FROM markers
    UNION ALL SELECT 'customer_state_map', count(*), sum(customer_count) FROM {customer_state_map}
    UNION ALL SELECT 'seller_state_map', count(*), sum(seller_count) FROM {seller_state_map}
)
