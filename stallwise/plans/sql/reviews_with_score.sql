SELECT * FROM typed_reviews WHERE review_score IN (5, 4, 1)
