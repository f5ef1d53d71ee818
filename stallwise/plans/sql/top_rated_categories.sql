SELECT * FROM {category_mean_score} WHERE rank_no <= 10
