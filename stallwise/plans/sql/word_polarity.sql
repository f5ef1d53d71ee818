SELECT *, ((good_count + 1) / (sum(good_count) OVER () + count(*) OVER ()))
          / ((bad_count + 1) / (sum(bad_count) OVER () + count(*) OVER ())) AS lift
FROM (
    SELECT word, count(*) FILTER (review_score > 1) AS good_count, count(*) FILTER (review_score = 1) AS bad_count
    FROM words
    WHERE review_score IN (5, 4, 1)
    GROUP BY ALL
)
