SELECT review_id, order_id, if(review_score IS NULL, NULL, review_class) AS review_class,
       coalesce(review_creation_date >= '2019-03-01', false) AS is_held_out
FROM filled_reviews
WHERE review_comment_message <> 'No Comment'
