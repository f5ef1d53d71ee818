SELECT * EXCLUDE (file_row, category, review_class), review_class FROM fact
