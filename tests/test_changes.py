"""Tests for change detection between two table snapshots against a multiset comparison."""

import random
from collections import Counter

from stallwise.operators.changes import find_changed_keys
from stallwise.operators.relational import create_small_table
from tests.comparing import assert_rows

SCHEMA = "row int, sign string, `balance.due` double"


def test_changed_keys_handle_duplicates_nulls_and_reordered_columns(spark):
    rng = random.Random(3)

    def random_rows(count: int) -> list[tuple]:
        column_values = [None, *range(60)], [None, "", "a"], [None, 0.0, 1.5]
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    common = random_rows(200)
    before = [*common, *random_rows(10)]
    after = [*common, *common[:5], *random_rows(10)]
    diff = Counter(before).items() ^ Counter(after).items()
    reordered_df = create_small_table(spark, after, SCHEMA).select(
        "sign", "`balance.due`", "row"
    )
    changed_keys = find_changed_keys(
        create_small_table(spark, before, SCHEMA), reordered_df, "row"
    )
    assert_rows(changed_keys, {row[:1] for row, _ in diff})


def test_empty_snapshot_marks_all_keys_as_changed(spark):
    empty_df = create_small_table(spark, [], SCHEMA)
    df = create_small_table(spark, [(1, "a", None)] * 2, SCHEMA)
    assert_rows(find_changed_keys(df, empty_df, "row"), [(1,)])
    assert_rows(find_changed_keys(empty_df, empty_df, "row"), [])
