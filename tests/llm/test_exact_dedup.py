"""Tests for exact deduplication against reference SQL, brute force and handwritten cases."""

import random
import re

from stallwise.llm import exact_dedup, queries
from stallwise.llm.exact_dedup import find_exact_duplicates
from stallwise.llm.sql import EXACT_DUPLICATES
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import documents


def test_exact_dedup_matches_reference_sql(spark, supplied_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, supplied_dir), EXACT_DUPLICATES, supplied_dir
    )


def test_handles_edge_case_rows_and_texts_that_differ_at_each_stage(spark, as_if_large):
    long_text = "word " * 200_000
    rows = [
        *[(1, None), (2, ""), (3, " "), (4, "\r\n\t")],
        *[
            (7, "a b"),
            (-5, "a\x0b\x0c b"),
            (7, "a b"),
            (None, "a b"),
            (8, "a\u00a0b"),
            (9, "A b"),
        ],
        *[
            (10, long_text + "x"),
            (11, long_text + "y"),
            (12, long_text.replace(" ", "\n\n") + "y"),
        ],
    ]
    groups = [[1, 2], [3, 4], [-5, 7], [8], [9], [10], [11, 12]]
    expected = [
        (doc_id, group[0], len(group), doc_id == group[0])
        for group in groups
        for doc_id in group
    ]
    assert_rows(find_exact_duplicates(documents(spark, rows)), expected)


def test_deduplicates_random_texts_with_shared_lengths_and_prefixes(spark):
    rng = random.Random(0)
    texts = [
        rng.choice(["", "é" * 40, "same " * 400])
        + "".join(rng.choices("ab \n", k=n % 6))
        for n in range(900)
    ]
    normalized = [re.sub(r"[ \t-\r]+", " ", text) for text in texts]
    keep_ids = [normalized.index(text) for text in normalized]
    expected = [
        (n, keep_id, keep_ids.count(keep_id), keep_id == n)
        for n, keep_id in enumerate(keep_ids)
    ]
    assert_rows(find_exact_duplicates(documents(spark, enumerate(texts))), expected)


def test_skewed_group_and_saturated_bitmap_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 1)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', id * sign(id % 3)) AS text"
    )
    expected = [(n, n, 1, True) if n % 3 else (n, 0, 1000, n == 0) for n in range(3000)]
    assert_rows(find_exact_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
