"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallwise.llm import jaccard, queries, shingles
from stallwise.llm.jaccard import jaccard_components, jaccard_links
from stallwise.llm.sql import JACCARD_COMPONENTS
from stallwise.llm.tiles import TILE_COLUMNS
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import documents, prose, reference_connected_components


def build_shingles_and_edges(
    texts: dict, percent: int, width: int
) -> tuple[dict, list[tuple]]:
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return sets, edges


def brute_force_dedup(texts: dict, percent: int = 80, width: int = 5) -> list[tuple]:
    sets, edges = build_shingles_and_edges(texts, percent, width)
    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in reference_connected_components(sets, edges).items()
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


def test_jaccard_join_matches_sql(spark, supplied_dir):
    result = queries.jaccard_join(spark, supplied_dir)
    assert_matches_sql(result, JACCARD_COMPONENTS, supplied_dir)


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(shingle_count + 4))

    long_text = prose(1, 60_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "Hi there",
        "hi\x0bTHERE ",
        "hi there you",
        "É",
        "é",
        "a\u00a0b",
    ]
    texts += [
        "x " * 5,
        "x " * 50,
        "x " * 4,
        long_text,
        long_text + " end",
        long_text[:20_000] + prose(2, 50_000),
    ]
    texts += [
        make_text("a", 100),
        make_text("a", 80),
        make_text("a", 64),
        make_text("b", 100),
        make_text("b", 79),
    ]
    rows = [*enumerate(texts, -3), (None, long_text), (1, texts[4])]
    expected = brute_force_dedup(dict(enumerate(texts, -3)))
    assert len({root for *_, root in expected}) == len(texts) - 5
    assert_rows(jaccard_components(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("percent", "width", "hot_share"), [(80, 5, 1 / 16), (70, 2, 1 / 1000)]
)
def test_clusters_near_duplicates_around_threshold(
    spark, monkeypatch, percent, width, hot_share
):
    monkeypatch.setattr(shingles, "_HOT_SHARE", hot_share)
    monkeypatch.setattr(shingles, "_SHINGLES_PER_BUCKET", 1000)
    rng = random.Random(percent)
    texts = [prose(seed, 14 * width) for seed in range(4)]
    for _ in range(500):
        texts.append(apply_random_edits(rng.choice(texts[:60]), rng, rng.randrange(4)))
    texts_by_id = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    expected = brute_force_dedup(texts_by_id, percent, width)
    assert 4 < len({root for *_, root in expected}) < 400
    assert_rows(
        jaccard_components(documents(spark, texts_by_id.items()), percent, width),
        expected,
    )


def test_small_vocabulary_converges_over_many_rounds(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "_LEADER_GROWTH", 8)
    rng = random.Random(3)
    vocabulary = "abcdefghijklmnopq"
    texts = {n: " ".join(rng.sample(vocabulary, rng.randint(5, 9))) for n in range(500)}
    result = jaccard_components(documents(spark, texts.items()), width=1)
    assert_rows(result, brute_force_dedup(texts, width=1))


@pytest.fixture
def verified(monkeypatch) -> list:
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.select("low", "high").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    return verified_pairs


def test_borderline_cluster_verifies_few_pairs(spark, verified):
    rng, original = random.Random(7), prose(7, 150)
    texts = {
        n: apply_random_edits(original, rng, rng.randint(1, 4)) for n in range(1200)
    }
    assert_rows(
        jaccard_components(documents(spark, texts.items())), brute_force_dedup(texts)
    )
    assert len(set(verified)) == len(verified) < 10 * len(texts)


def test_large_cluster_verifies_few_pairs_without_repeats(spark, verified):
    rng = random.Random(5)
    original = prose(5, 200)
    shared_prefix = prose(6, 170)
    rows = [(n, apply_random_edits(original, rng, 1)) for n in range(1000)]
    rows += [(n, f"{shared_prefix} {prose(n, 30)}") for n in range(1000, 2000)]
    result = jaccard_components(documents(spark, rows)).select("doc_id", "component_id")
    assert_rows(result, [(n, 0 if n < 1000 else n) for n in range(2000)])
    assert len(set(verified)) == len(verified) < 15_000


def test_returns_each_link_once_with_similarity(
    spark, as_if_large, monkeypatch, verified
):
    monkeypatch.setattr(jaccard, "BLOCK_SIZE", 8)
    rng = random.Random(9)
    long_text = prose(9, 60_000)
    texts = [prose(seed, 70) for seed in range(3)]
    for _ in range(300):
        texts.append(apply_random_edits(rng.choice(texts[:40]), rng, rng.randrange(4)))
    texts = dict(
        enumerate(
            [
                *texts,
                None,
                "",
                " ",
                "Hi there",
                "hi\nTHERE",
                long_text,
                long_text + " end",
            ]
        )
    )
    sets, edges = build_shingles_and_edges(texts, 80, 5)
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == sets[doc_id])
        for doc_id in sets
    }
    degree = Counter(node for edge in edges for node in edge)

    members, pairs = jaccard_links(
        documents(spark, [*texts.items(), (0, texts[0]), (None, long_text)])
    )
    assert_rows(
        members,
        [
            (
                doc_id,
                len(ngrams),
                canonical_ids[doc_id] if ngrams else doc_id,
                degree[doc_id],
            )
            for doc_id, ngrams in sets.items()
        ],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in edges
        if (a, b) == (canonical_ids[a], canonical_ids[b])
    ]
    assert_rows(pairs, expected)
    assert 100 < len(expected) <= len(verified) == len(set(verified))


def test_skewed_join_is_split_into_small_tiles_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SIZE", 32)
    join_stats, original_join = [], jaccard._met

    def join_spy(*args):
        task_id = F.spark_partition_id().alias("task")
        tile_counts = (
            original_join(*args).groupBy(task_id, "token", *TILE_COLUMNS).count()
        )
        join_stats.append(
            tile_counts.groupBy("task").agg(F.sum("count"), F.max("count")).collect()
        )
        return original_join(*args)

    monkeypatch.setattr(jaccard, "_met", join_spy)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(80)]
    texts = {n: " ".join(rng.sample(vocabulary, 58)) for n in range(400)}
    result = jaccard_components(documents(spark, texts.items()), width=1)
    assert_rows(result, brute_force_dedup(texts, width=1))
    _, task_sizes, max_tile_sizes = zip(
        *max(join_stats, key=lambda tasks: sum(row[1] for row in tasks))
    )
    assert sum(task_sizes) > 400**2 and max(task_sizes) < 0.45 * sum(task_sizes)
    assert max(max_tile_sizes) < 3 * 32**2


def test_suffix_filter_never_underestimates_and_overlaps_are_exact():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(60, size=rng.integers(1, 40))) for _ in range(1000)]
    left = pa.array(sets)[:500]
    right = pa.array(sets)[500:]
    overlaps = [len(set(a) & set(b)) for a, b in zip(sets, sets[500:])]
    min_lengths = np.minimum(left.value_lengths(), right.value_lengths())
    bounds = jaccard._overlap_upper_bounds(left, right, rng.integers(70, size=500))
    assert (overlaps <= bounds).all() and (bounds <= min_lengths).all()
    assert (bounds < min_lengths).mean() > 0.5
    assert jaccard._count_overlaps(left, right).tolist() == overlaps


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    assert_rows(
        jaccard_components(documents(spark, rows)), brute_force_dedup(dict(rows))
    )
    members, pairs = jaccard_links(documents(spark, rows))
    assert_rows(members, [(doc_id, 0, doc_id, 0) for doc_id, _ in rows])
    assert_rows(pairs, [])
