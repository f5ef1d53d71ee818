SELECT review_id, order_id, regexp_replace(review_comment_title, '[[:punct:]]', '', 'g') AS title,
       regexp_replace(review_comment_message, '[[:punct:]]', '', 'g') AS message
FROM order_reviews
