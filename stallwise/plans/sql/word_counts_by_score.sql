SELECT *, row_number() OVER (PARTITION BY review_score ORDER BY word_count DESC, word) AS rank_no
FROM (
    SELECT review_score::INT AS review_score, word, count(*) AS word_count
    FROM words
    WHERE words.review_score IN (5, 4, 1)
    GROUP BY ALL
)
