WITH sold AS (
    SELECT seller_id, order_id, price,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM typed_items JOIN typed_orders USING (order_id)
),
served AS (SELECT DISTINCT seller_id, order_id, late FROM sold)
SELECT seller_id, seller_state,
       (SELECT count(*) FROM sold WHERE seller_id = seller.seller_id) AS item_count,
       (SELECT count(*) FROM served WHERE seller_id = seller.seller_id) AS order_count,
       coalesce((SELECT sum(price) FROM sold WHERE seller_id = seller.seller_id), 0)::DECIMAL(22, 2) AS revenue,
       (SELECT avg(review_score) FROM served JOIN typed_reviews USING (order_id)
        WHERE seller_id = seller.seller_id) AS mean_score,
       (SELECT avg(late::INT) FROM served WHERE seller_id = seller.seller_id) AS late_share
FROM sellers AS seller
