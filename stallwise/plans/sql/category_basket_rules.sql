WITH RECURSIVE
bought AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM order_items
    JOIN filled_products USING (product_id)
    JOIN product_translation USING (product_category_name)
    WHERE product_category_name_english IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM bought),
held(order_id, categories) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM bought
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM held JOIN bought USING (order_id), total
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY categories, category) >= greatest(5000, baskets)
),
sets AS (SELECT categories, count(*) AS orders FROM held GROUP BY categories),
rules AS (
    SELECT list_filter(categories, lambda other: other <> consequent) AS antecedent, consequent,
           orders AS order_count
    FROM (SELECT *, unnest(categories) AS consequent FROM sets WHERE len(categories) > 1)
)
SELECT antecedent, consequent, order_count, order_count / baskets AS support,
       order_count / given.orders AS confidence, confidence / (single.orders / baskets) AS lift
FROM rules
JOIN sets AS given ON given.categories = antecedent
JOIN sets AS single ON single.categories = [consequent], total
