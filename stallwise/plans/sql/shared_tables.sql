-- What the statements in this folder share: typed tables, the sales fact, markers and words.
WITH
typed_orders AS (
    SELECT order_id, customer_id, order_status,
           TRY_CAST(nullif(regexp_extract(COLUMNS('_(timestamp|at|date)$'),
               '^(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d\d\d)-\d\d-\d\d '
               || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '') AS TIMESTAMP),
           file_row
    FROM market_orders
),
typed_items AS (
    SELECT order_id, order_item_id, product_id, seller_id,
           TRY_CAST(nullif(regexp_extract(COLUMNS('_date$'),
               '^(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d\d\d)-\d\d-\d\d '
               || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '') AS TIMESTAMP),
           TRY_CAST(regexp_extract(COLUMNS(['price', 'freight_value']), '^-?\d{1,9}(\.\d+)?$') AS DECIMAL(12, 2))
    FROM order_items
),
typed_payments AS (
    SELECT order_id, payment_sequential, payment_type,
           TRY_CAST(regexp_extract(payment_value, '^-?\d{1,9}(\.\d+)?$') AS DECIMAL(12, 2)) AS payment_value
    FROM payments
),
typed_reviews AS (
    SELECT review_id, order_id,
           TRY_CAST(regexp_extract(review_score, '^-?\d{1,9}(\.\d+)?$') AS DOUBLE) AS review_score,
           review_comment_title, review_comment_message,
           TRY_CAST(nullif(regexp_extract(COLUMNS('_date$'),
               '^(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d\d\d)-\d\d-\d\d '
               || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '') AS TIMESTAMP)
    FROM order_reviews
),
typed_products AS (
    SELECT product_id, product_category_name,
           TRY_CAST(regexp_extract(COLUMNS('_(lenght|qty|g|cm)$'), '^-?\d{1,9}(\.\d+)?$') AS DOUBLE)
    FROM products
),
typed_points AS (
    SELECT geolocation_zip_code_prefix,
           TRY_CAST(regexp_extract(COLUMNS('_(lat|lng)$'), '^-?\d{1,9}(\.\d+)?$') AS DOUBLE),
           geolocation_city
    FROM geolocation
),
filled_orders AS (
    SELECT order_id,
           last_value(COLUMNS(* EXCLUDE (order_id, file_row)) IGNORE NULLS) OVER (ORDER BY file_row),
           file_row
    FROM typed_orders
),
filled_products AS (
    SELECT product_id, coalesce(product_category_name, 'otros') AS product_category_name,
           coalesce(COLUMNS('_(lenght|qty|g|cm)$'), median(COLUMNS('_(lenght|qty|g|cm)$')) OVER ())
    FROM typed_products
),
filled_reviews AS (
    SELECT * REPLACE (coalesce(review_comment_title, 'None') AS review_comment_title,
                      coalesce(review_comment_message, 'No Comment') AS review_comment_message),
           CASE WHEN review_score >= 4 THEN 'Excelente!'
                WHEN review_score = 3 THEN 'Buena'
                ELSE 'Mala' END AS review_class
    FROM typed_reviews
),
fact AS (
    SELECT *, product_category_name_english AS category
    FROM filled_orders
    JOIN typed_items USING (order_id)
    JOIN sellers USING (seller_id)
    JOIN filled_products USING (product_id)
    JOIN filled_reviews USING (order_id)
    JOIN product_translation USING (product_category_name)
    LEFT JOIN typed_payments USING (order_id)
),
locations AS (
    SELECT *
    FROM typed_orders
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN typed_points ON customer_zip_code_prefix = geolocation_zip_code_prefix
),
markers AS (
    SELECT order_id, order_purchase_timestamp, geolocation_lat AS lat, geolocation_lng AS lng
    FROM locations
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
),
comments AS (
    SELECT review_id, order_id, review_score,
           regexp_replace(review_comment_message, '[[:punct:]]', '', 'g') AS message
    FROM typed_reviews
    WHERE review_comment_message <> 'No Comment'
),
tokenized AS (
    SELECT review_id, order_id, review_score,
           list_filter(regexp_split_to_array(lower(message), '[\s\p{Z}\x0b\x1c-\x1f\x85]+'),
                       lambda token: token <> '' AND NOT list_contains(stop_list, token)) AS tokens
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM comments)
),
words AS (
    SELECT order_id, review_score, unnest(tokens) AS word FROM tokenized
),
item_days AS (
    SELECT shipping_limit_date::DATE AS ds, count(*) AS item_count
    FROM typed_items
    WHERE shipping_limit_date IS NOT NULL
    GROUP BY ALL
)
