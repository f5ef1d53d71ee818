"""Detect changes between two catalogue snapshots and find the affected orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.cleaning import with_default_category
from stallwise.operators.relational import project, union_all
from stallwise.operators.sieve import with_keys
from stallwise.sources.marketplace import Marketplace


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` with inserted, deleted or updated rows.

    The comparison is null-safe and takes duplicate row counts into account.
    """
    signed_dfs = [
        project(df, before.columns).select(
            F.struct("*").alias("row"), F.lit(sign).alias("sign")
        )
        for df, sign in ((before, -1), (after, 1))
    ]
    net_counts = (
        union_all(signed_dfs).groupBy("row").agg(F.sum("sign").alias("balance"))
    )
    return (
        net_counts.filter("balance != 0")
        .select(F.col("row")[key].alias(key))
        .distinct()
    )


def find_changed_dimension_keys(
    before: Marketplace, after: Marketplace
) -> dict[str, DataFrame]:
    """Return the ``seller_id`` and ``product_id`` values of changed rows, keyed by column name.

    A product also counts as changed if only the translation of its (possibly default) category did.
    """
    category_key = "product_category_name"
    changed_categories = find_changed_keys(
        before.translation, after.translation, category_key
    )
    retranslated_products = with_default_category(after.products).join(
        changed_categories, category_key, "left_semi"
    )
    changed_products = find_changed_keys(before.products, after.products, "product_id")
    return {
        "seller_id": find_changed_keys(before.sellers, after.sellers, "seller_id"),
        "product_id": changed_products.union(
            retranslated_products.select("product_id")
        ),
    }


def find_affected_orders(
    items: DataFrame, keys_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each distinct ``order_id`` with an item that references any of the given keys."""
    matched_items = (
        with_keys(items, keys.select(name)) for name, keys in keys_by_column.items()
    )
    return union_all(df.select("order_id") for df in matched_items).dropna().distinct()
