SELECT word, count(*) AS word_count, count(DISTINCT comment_no) AS review_count
FROM (
    SELECT comment_no, unnest(regexp_split_to_array(lower(message), '[\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS word
    FROM (SELECT message, row_number() OVER () AS comment_no FROM comments)
)
WHERE word <> ''
GROUP BY ALL
