SELECT review_id, order_id, review_score, coalesce(array_to_string(tokens, ' '), '') AS message
FROM tokenized
