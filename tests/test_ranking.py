"""Tests for relational operators, sorting, ranking and quantiles against Python and NumPy."""

import random
from collections import Counter

import numpy as np
import pytest

from stallwise.operators import ranking
from stallwise.operators.quantiles import approx_weighted_quantiles, exact_quantiles
from stallwise.operators.relational import (
    drop_missing,
    project,
    rename_columns,
    create_small_table,
)
from stallwise.plans import sales
from stallwise.plans.sql import load_query
from tests.comparing import assert_rows, rows_of, run_sql


def test_project_selects_columns_by_name_or_position(spark):
    df = create_small_table(spark, [(1, 2, 3)], "a int, `b.c` int, d int")
    assert project(df, ["d", 1]).columns == ["d", "b.c"]


def test_rename_columns_supports_swaps_and_ignores_missing_columns(spark):
    df = create_small_table(spark, [], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "a", "gone": "c"}).columns == ["b", "a"]


def test_drop_missing_removes_rows_with_any_missing_coordinate(spark):
    points = [(1.0, None), (None, 2.0), (float("nan"), 2.0), (3.0, 4.0)]
    df = create_small_table(spark, points, "lat double, lng double")
    assert_rows(drop_missing(df, ["lat", "lng"]), [(3.0, 4.0)])


@pytest.mark.parametrize(("descending", "order"), [(True, "dbca"), (False, "bcda")])
def test_sort_rows_puts_nulls_last_and_breaks_ties_by_key(spark, descending, order):
    df = create_small_table(
        spark, [("a", None), ("c", 1), ("b", 1), ("d", 2)], "key string, n int"
    )
    rows = rows_of(ranking.sort_rows(df, "n", "key", descending))
    assert "".join(key for key, _ in rows) == order


def test_sort_rows_sorts_globally(spark, supplied_dir, as_if_large):
    expected = run_sql(load_query("sort_rows"), supplied_dir)
    assert rows_of(sales.sort_rows(spark, supplied_dir)) == rows_of(expected)


def test_top_rows_breaks_ties_by_smallest_key(spark):
    df = create_small_table(
        spark, [(key, 1) for key in "kjihgfedcba"], "key string, n int"
    )
    expected = [(key, 1, rank) for rank, key in enumerate("abcdefghij", 1)]
    assert_rows(ranking.top_rows(df, "n", "key", 10), expected)


def test_ranks_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["rare", None]),
            f"{rng.choice('aé😐～')}{n}",
            rng.choice([1, 1, 1, n]),
        )
        for n in range(2000)
    ]
    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        group_counts[row[0]] += 1
        expected.append((*row, group_counts[row[0]]))
    df = create_small_table(spark, rows, "shop string, key string, n int")
    assert_rows(ranking.rank_all(df, "n", "key", ["shop"]), expected)


def make_histogram_rows(largest_frequency: int) -> list[tuple[str, int, int]]:
    rng = random.Random(largest_frequency)
    return [
        (shop, value, int(largest_frequency ** rng.random()))
        for shop, size in (("hot", 30_000), ("pair", 2), ("single", 1))
        for value in rng.sample(range(-(10**6), 10**7), size)
    ]


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rows = make_histogram_rows(9)
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    expected = []
    for shop in ("hot", "pair", "single"):
        values, frequencies = np.array([row[1:] for row in rows if row[0] == shop]).T
        expected.append(
            (
                shop,
                *np.quantile(values.repeat(frequencies), list(probabilities.values())),
            )
        )
    histogram = create_small_table(
        spark, rows, "shop string, value bigint, frequency bigint"
    )
    assert_rows(exact_quantiles(histogram, ["shop"], probabilities), expected)


@pytest.mark.parametrize("largest_frequency", [1, 10**12])
def test_approx_weighted_quantiles_are_input_values_within_rank_tolerance(
    spark, largest_frequency
):
    rows = make_histogram_rows(largest_frequency)
    probabilities = {"p50": 0.5, "p99": 0.99, "most": 1.0}
    df = create_small_table(
        spark, rows, "shop string, value bigint, frequency bigint"
    ).repartition(4)
    results = rows_of(approx_weighted_quantiles(df, "shop", probabilities))
    assert len(results) == 3
    for shop, count, *estimates in results:
        values, frequencies = np.array([row[1:] for row in rows if row[0] == shop]).T
        assert count == frequencies.sum()
        for probability, estimate in zip(probabilities.values(), estimates):
            assert estimate in values
            assert frequencies[values < estimate].sum() <= (probability + 0.002) * count
            assert (
                frequencies[values <= estimate].sum() >= (probability - 0.002) * count
            )
