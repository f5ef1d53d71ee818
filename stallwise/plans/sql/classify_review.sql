SELECT review_id, order_id, review_score, review_class FROM filled_reviews
