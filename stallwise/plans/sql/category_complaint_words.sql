WITH ordered AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM order_items
    JOIN filled_products USING (product_id)
    JOIN product_translation USING (product_category_name)
)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY word_count DESC, word)::INT AS rank_no
FROM (
    SELECT category, word, count(*) AS word_count
    FROM words JOIN ordered USING (order_id)
    WHERE review_score = 1 AND category IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
