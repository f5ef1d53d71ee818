"""Check that prefiltered joins match plain joins regardless of filter saturation."""

import pytest

from stallwise.operators import sieve
from tests.comparing import assert_rows


@pytest.mark.parametrize("words", [1, 16, sieve.FILTER_WORDS])
def test_prefiltered_join_matches_plain_join_on_duplicate_and_null_keys(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    key_exprs = [
        "nullif(string(id % 700), '6') AS `order.id`",
        "nullif(id % 2 * -1D, -1) AS side",
    ]
    df = spark.range(2_000).selectExpr("id", *key_exprs)
    keys_df = (
        spark.range(0, 900, 3)
        .selectExpr(*key_exprs)
        .selectExpr("`order.id`", "abs(side) AS side")
    )
    for operator, join_type in (
        (sieve.with_keys, "left_semi"),
        (sieve.without_keys, "left_anti"),
    ):
        actual = operator(df, keys_df.union(keys_df))
        assert_rows(
            actual.select("id"),
            df.join(keys_df, keys_df.columns, join_type).select("id"),
        )


def test_empty_key_set_yields_no_candidates(spark):
    candidate_df, unmatched_df = sieve.split_by_key_filter(
        spark.range(10), spark.range(0)
    )
    assert (candidate_df.count(), unmatched_df.count()) == (0, 10)
