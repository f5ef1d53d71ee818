SELECT * EXCLUDE (review_class) FROM filled_reviews
