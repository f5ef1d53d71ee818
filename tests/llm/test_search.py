"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stallwise.llm import queries, search
from stallwise.llm.search import Bm25Params, build_index, search_index
from stallwise.llm.sql import BM25_TOP_MATCHES
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import documents, prose, table

QUERY_SCHEMA = "item_id long, text string"


def terms_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(
    texts: dict, query_texts: dict, k: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    term_freqs = {
        doc_id: Counter(terms_of(text))
        for doc_id, text in texts.items()
        if terms_of(text)
    }
    total_terms = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)

    def score(tf: Counter, terms: list[bytes]) -> int:
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms
            if term in tf
        )

    rows = []
    for item_id, terms in zip(query_texts, map(terms_of, query_texts.values())):
        top_k = sorted(
            (-score(tf, terms), doc_id) for doc_id, tf in term_freqs.items()
        )[:k]
        rows += [
            (item_id, rank, hit_id, -neg_score)
            for rank, (neg_score, hit_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def test_lexical_search_matches_sql(spark, supplied_dir):
    assert_matches_sql(
        queries.lexical_search(spark, supplied_dir), BM25_TOP_MATCHES, supplied_dir
    )


def test_handles_ties_and_common_terms_across_segments_and_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(search, "_SEGMENT_BYTES", 3000)
    monkeypatch.setattr(search, "_TERMS_PER_BLOCK", 50)
    rng = random.Random(0)

    def make_text(num_words: int) -> str:
        return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))

    ids = rng.sample(range(-5000, 5000), 1200)
    texts = {
        doc_id: "all w2 w3" if doc_id % 3 == 0 else f"all {make_text(doc_id % 17)}"
        for doc_id in ids
    }
    query_texts = dict(
        enumerate(["all", "all w3 w2", *(make_text(1 + n % 9) for n in range(60))])
    )
    index = build_index(documents(spark, texts.items()))
    queries_df = table(spark, query_texts.items(), QUERY_SCHEMA)
    assert index.select("segment").distinct().count() > 9
    assert_rows(search_index(index, queries_df), brute_force_bm25(texts, query_texts))
    assert_rows(
        search_index(index, queries_df, 1, Bm25Params(0, 0)),
        brute_force_bm25(texts, query_texts, 1, 0, 0),
    )


def test_handles_edge_case_documents_and_queries(spark):
    long_text = prose(1, 100_000) + " needle"
    texts = [
        None,
        "",
        " ?! ",
        "A_b-c\x00d",
        "É é 😐x a b",
        long_text,
        "Needle, NEEDLE",
        "007 7",
    ]
    query_texts = [
        None,
        "",
        "...",
        "unknown",
        "needle needle",
        "É",
        "A B 😐X",
        "d_7",
        long_text,
    ]
    docs = documents(spark, [*enumerate(texts), (6, texts[6]), (None, "needle")])
    queries_df = table(
        spark,
        [*enumerate(query_texts), (4, query_texts[4]), (None, "needle")],
        QUERY_SCHEMA,
    )
    expected = brute_force_bm25(dict(enumerate(texts)), dict(enumerate(query_texts)))
    assert {row[0] for row in expected} == {4, 5, 6, 7, 8}
    assert_rows(search_index(build_index(docs), queries_df), expected)


def test_common_term_creates_accumulators_only_if_it_could_tie():
    rare = search._Postings(np.array([5, 9, 700]), np.array([10, 10, 1]), 10)
    common = search._Postings(np.arange(1, 1000, 2), np.full(500, 10), 10)
    candidates, scores = search._accumulate_scores([rare, common], [100, 50], 1000, k=2)
    assert (candidates.tolist(), scores.tolist()) == ([5, 9], [1500, 1500])
    assert (
        len(search._accumulate_scores([rare, common], [100, 100], 1000, k=2)[0]) == 501
    )


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None], ["a"]), (["a"], [])]
)
def test_handles_empty_input(spark, texts, asked):
    index = build_index(documents(spark, enumerate(texts)))
    assert_rows(search_index(index, table(spark, enumerate(asked), QUERY_SCHEMA)), [])
