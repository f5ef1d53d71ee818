"""Tests that source mixing targets match exact arithmetic and rounding guarantees hold."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest

from stallwise.llm import mixing, queries, tables
from stallwise.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from stallwise.operators.relational import create_small_table
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, source string"


def exact_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = dict.fromkeys(sizes, 0)
    remaining = Fraction(sizes.total())
    while remaining:
        active_weights = {
            key: weights[key] for key in sizes if targets[key] < 3 * sizes[key]
        }
        for source, weight in active_weights.items():
            uncapped_target = targets[source] + remaining * weight / sum(
                active_weights.values()
            )
            targets[source] = min(uncapped_target, 3 * sizes[source])
        remaining = Fraction(sizes.total()) - sum(targets.values())
    return targets


def assert_valid_mix(mix, rows, whole: bool = False) -> None:
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc_id, _, source in rows:
        source_sizes[source] += sizes[doc_id]
    for row in mix.collect():
        rows_by_source[row.source].append(row)
        assert (row.size, row.source_size) == (
            sizes.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert (
            row.copies * row.size <= row.taken <= 3 * row.size and 0 <= row.copies <= 3
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
    assert not sizes
    for source, target in exact_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert source_rows[0].target == pytest.approx(float(target))
        rounding_error = abs(sum(row.taken for row in source_rows) - target)
        assert (
            rounding_error
            <= (max(row.size for row in source_rows) if whole else 1) / 2 + 1e-6
        )
        assert sum(row.taken != row.copies * row.size for row in source_rows) <= (
            not whole
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_source_mixing_meets_targets(spark, supplied_dir, scale):
    sf_dir = str(Path(supplied_dir).with_name(scale))
    docs = queries.read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_valid_mix(queries.source_mixing(spark, sf_dir), rows_of(docs))


def test_truncates_long_document_to_target_word_count(spark):
    long_text = " " + "é\t😐 \n" * 150_000
    docs = table(spark, [(1, long_text, "a"), (2, "w " * 150_000, "b")], SCHEMA)
    corpus = repeat_documents(docs, mix_sources(docs, cyclic_weights(docs, (1, 2))))
    assert corpus.columns == docs.columns
    expected = [(1, long_text[: 5 * 75_000 - 1]), *[(2, "w " * 150_000)] * 2]
    assert sorted(rows_of(corpus.select("doc_id", "text"))) == expected


def test_deep_reduction_tree_handles_skew_capped_sources_and_edge_cases(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None], [50, 20, 1, 2, 10, 17], k=1500
    )
    rows = [(n, "w\n" * rng.randrange(9), source) for n, source in enumerate(sources)]
    rows += [(-1, None, "silent"), (-2, " ", "hot"), (-3, "w " * 2000, "long")]

    def build_mix(rows):
        docs = table(spark, rows, SCHEMA)
        weights = cyclic_weights(docs, (1, 2, 3))
        return docs, mix_sources(docs, weights, fan_in=12, whole_documents=True)

    docs, mix = build_mix([*rows, *rows[:50], (None, "w", "hot")])
    assert_valid_mix(mix, rows, whole=True)
    corpus = repeat_documents(docs, mix)
    assert corpus.columns == docs.columns
    expected_copies = mix.filter("copies > 0").select("doc_id", "copies")
    assert_rows(corpus.groupBy("doc_id").count(), expected_copies)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    assert_rows(build_mix(rows[::-1])[1], mix)


def test_pivotal_sampling_preserves_total_mass_and_inclusion_probabilities():
    rng = random.Random(2)
    sizes = (1, 40, 7, 7, 300)
    probabilities = (0.5, 0.1, 0.9, 0.3, 0.25)
    masses = [size * p for size, p in zip(sizes, probabilities)]
    inclusion_rates = Counter()
    for _ in range(20_000):
        rows = [
            {"id": i, "size": size, "mass": mass, "draw": rng.random()}
            for i, (size, mass) in enumerate(zip(sizes, masses))
        ]
        sampled = list(mixing._pivotal_sample(rows))
        assert sum(0 < row["mass"] < row["size"] for row in sampled) <= 1
        assert abs(sum(row["mass"] for row in sampled) - sum(masses)) < 1e-9
        inclusion_rates.update(
            {row["id"]: row["mass"] / row["size"] / 20_000 for row in sampled}
        )
    assert [inclusion_rates[i] for i in range(5)] == pytest.approx(
        probabilities, abs=0.015
    )


def test_source_without_weight_is_not_sampled(spark):
    docs = table(spark, [(1, "a b", "listed"), (2, "a b c d e f g h", "other")], SCHEMA)
    weights = create_small_table(
        spark, [("listed", 0.5), ("absent", 9.0)], "source string, weight double"
    )
    mix = mix_sources(docs, weights).select("doc_id", "target", "copies")
    assert_rows(mix, [(1, 6.0, 3), (2, 0.0, 0)])


def test_handles_empty_input(spark):
    docs = table(spark, [], SCHEMA)
    assert_rows(mix_sources(docs, cyclic_weights(docs, (1, 2))), [])
