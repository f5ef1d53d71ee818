"""Exact reference implementations of four jobs in plain DuckDB SQL.

The queries compare full texts and enumerate all pairs, providing an independent check of the
hashing and filtering in the operators.
"""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
    FROM split, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS places(place)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

MAXIMAL_CONVERSATIONS = """
WITH
logged AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
),
turns AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text))
               AS place
    FROM logged
),
whole AS (SELECT conv_id, list([role, text] ORDER BY place) AS said FROM turns GROUP BY conv_id),
maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS copies
    FROM whole
    WHERE NOT EXISTS (
        FROM whole AS longer
        WHERE len(longer.said) > len(whole.said) AND longer.said[: len(whole.said)] = whole.said
    )
    GROUP BY said
),
placed AS (
    SELECT *, sum(length(rendered)) OVER (PARTITION BY conv_id ORDER BY place)::BIGINT AS stop
    FROM turns JOIN maximal USING (conv_id)
)
SELECT conv_id, count(*) AS n_turns, copies, string_agg(rendered, '' ORDER BY place) AS text,
       coalesce(list({'start': stop - length(text || '<|im_end|>') - 1, 'end': stop} ORDER BY place)
                FILTER (role = 'assistant'), []) AS loss_spans
FROM placed
GROUP BY conv_id, copies
"""

BM25_TOP_MATCHES = r"""
WITH
terms AS (
    SELECT is_query, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_query, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_query GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS occurrences FROM postings),
weighted AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
           25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * documents // occurrences AS m
    FROM postings, corpus
),
scores AS (
    SELECT id AS item_id, doc_id,
           sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM terms JOIN weighted USING (term)
    WHERE is_query
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
