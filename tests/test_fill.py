"""Tests for null imputation, checked against pure-Python reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from stallwise.operators import audits, cleaning, fill
from stallwise.operators.fill import (
    BLOCK_BITS,
    fill_constants,
    fill_median,
    forward_fill,
)
from stallwise.operators.relational import create_small_table
from stallwise.schemas import ORDER_DETAIL_COLUMNS
from tests.comparing import assert_rows
from tests.made_up import make_marketplace

SCHEMA = "place bigint, shop string, word string, amount int"


def reference_forward_fill(rows, per_shop=False):
    last_by_group = {}
    for position, shop, *values in sorted(rows):
        filled = last_by_group.setdefault(
            shop if per_shop else None, [None] * len(values)
        )
        filled[:] = [
            prev if value is None else value for prev, value in zip(filled, values)
        ]
        yield (position, shop, *filled)


def make_sparse_rows(position_bound: int) -> list[tuple]:
    rng = random.Random(position_bound)
    return [
        (
            position,
            rng.choice(["a", "a", "b", None]),
            rng.choice(["", "x", "y"]) if rng.random() < 0.4 else None,
            rng.randrange(100) if rng.random() < 0.03 else None,
        )
        for position in {
            rng.randrange(-position_bound, position_bound) for _ in range(400)
        }
    ]


def test_forward_fill_keeps_leading_nulls_and_spans_all_null_blocks(spark):
    words = [None, "a", None, None, None, None, "b", None]
    df = create_small_table(spark, enumerate(words), "place int, word string")
    filled_df = forward_fill(df, ["word"], "place", block_bits=(1, 1))
    assert_rows(filled_df, enumerate([None, "a", "a", "a", "a", "a", "b", "b"]))


@pytest.mark.parametrize(
    ("reach", "block_bits"),
    [(300, (2, 2)), (300, (4,)), (10**5, BLOCK_BITS), (2**63, BLOCK_BITS)],
)
def test_forward_fill_matches_sequential_reference(
    spark, as_if_large, reach, block_bits
):
    rows = make_sparse_rows(reach)
    df = create_small_table(spark, rows, SCHEMA).repartition(5)
    filled_df = forward_fill(df, ["word", "amount"], "place", block_bits=block_bits)
    assert_rows(filled_df, reference_forward_fill(rows))


@pytest.mark.parametrize(
    ("step", "levels"), [(1, 1), (2**20, 2), (2**32, 3), (2**46, 3)]
)
def test_cross_block_window_is_bounded_for_any_position_spacing(spark, step, levels):
    df = spark.range(-100_000, 100_000).selectExpr(
        "id", f"id * {step} AS _position", "if(id % 5000 = 0, id, null) AS value"
    )
    block_bits = fill._get_required_levels(df, [])
    top_level_blocks = (
        df.select(F.shiftright("_position", sum(block_bits))).distinct().count()
    )
    assert len(block_bits) == levels and top_level_blocks <= 2**16
    filled_df = forward_fill(
        df.withColumnRenamed("_position", "place"), ["value"], "place"
    )
    assert filled_df.filter("value = id - pmod(id, 5000)").count() == 200_000


def test_forward_fill_is_independent_per_group_including_null_key(spark):
    rows = make_sparse_rows(300)
    df = create_small_table(spark, rows, SCHEMA)
    filled_df = forward_fill(
        df, ["word", "amount"], "place", ["shop"], block_bits=(2, 2)
    )
    assert_rows(filled_df, reference_forward_fill(rows, per_shop=True))


def test_fill_median_averages_middle_values_for_even_count(spark):
    df = create_small_table(
        spark, [(size, None) for size in (1, 2, 3, 10, None)], "size int, other double"
    )
    assert_rows(
        fill_median(df, df.columns),
        [(size, None) for size in (1.0, 2.0, 2.5, 3.0, 10.0)],
    )


@pytest.mark.parametrize("count", [1, 500, 501])
def test_medians_are_exact_across_partitions(spark, as_if_large, count):
    rng = random.Random(count)
    sizes = [
        rng.choice([0.0, rng.uniform(-50, 900), rng.uniform(0, 9)])
        for _ in range(count)
    ]
    df = create_small_table(spark, [(size,) for size in [*sizes, None]], "size double")
    expected = [(size,) for size in [*sizes, statistics.median(sizes)]]
    assert_rows(fill_median(df.repartition(3), ["size"]), expected)


def test_fill_constants_does_not_treat_empty_string_as_null(spark):
    df = create_small_table(spark, [("",), (" ",), (None,)], "title string")
    assert_rows(fill_constants(df, {"title": "None"}), [("",), (" ",), ("None",)])


@pytest.mark.parametrize(
    ("clean", "table"),
    [
        (cleaning.clean_orders, "market_orders"),
        (cleaning.clean_products, "products"),
        (cleaning.clean_reviews, "order_reviews"),
    ],
)
def test_cleaning_is_idempotent(spark, awkward, clean, table):
    cleaned_df = clean(awkward.typed(table))
    materialized_df = spark.createDataFrame(cleaned_df.toArrow(), cleaned_df.schema)
    assert_rows(
        clean(awkward.replace(**{table: materialized_df}).typed(table)), materialized_df
    )


def test_fill_audit_counts_leading_nulls_as_missing_but_not_filled(spark):
    statuses = {1: None, 2: None, 3: None, 5: "shipped", 70_000: None, 900_000: None}
    orders = [
        {"order_status": status, "file_row": row} for row, status in statuses.items()
    ]
    audit = audits.fill_audit(make_marketplace(spark, market_orders=orders).orders)
    assert_rows(
        audit.filter(F.col("column_name") == "order_status"),
        [("order_status", 5, 2, 3, 0)],
    )


def test_fill_audit_returns_one_row_per_column_for_empty_input(spark):
    assert_rows(
        audits.fill_audit(make_marketplace(spark).orders),
        [(name, 0, 0, 0, 0) for name in ORDER_DETAIL_COLUMNS],
    )
