"""Erase buyers from the stored raw tables and both fact tables to fulfil privacy requests.

Deleting their rows is not enough. Nulls in an order are forward-filled from the previous order, so
other buyers' fact rows may contain the customer ID, status or timestamps of an erased order. Those
values are recomputed from the remaining orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import IncompleteErasureError
from stallwise.operators import facts
from stallwise.operators.cleaning import clean_orders
from stallwise.operators.fill import has_any_null
from stallwise.operators.relational import project, union_all
from stallwise.operators.sieve import split_by_key_filter, with_keys, without_keys
from stallwise.plans.maps import build_location_fact
from stallwise.schemas import (
    APPROVED_AT,
    DELIVERED,
    EXPORT_SCHEMAS,
    ORDER_DETAIL_COLUMNS,
)
from stallwise.session import run_concurrently, enable_skew_join
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse

# Tables with any number of rows per order, mapped to their row count column in the audit.
_ORDER_TABLES = {
    "order_items": "item_rows",
    "payments": "payment_rows",
    "order_reviews": "review_rows",
    "sales_fact": "fact_rows",
    "order_location_prices": "location_rows",
}
_PERSONAL_TABLES = (*_ORDER_TABLES, "market_orders", "customers")


def store_marketplace(market: Marketplace, warehouse: Warehouse) -> None:
    """Write copies of the nine raw tables and the two fact tables built from them."""
    stored_market = Marketplace.from_frames(
        warehouse.store_all(market.raw_tables(EXPORT_SCHEMAS))
    )
    builders = {
        "sales_fact": lambda: facts.sales_fact(facts.clean_marketplace(stored_market)),
        "order_location_prices": lambda: build_location_fact(stored_market),
    }
    run_concurrently(
        warehouse.spark, lambda name: warehouse.store(name, builders[name]()), builders
    )


def erase_buyers(warehouse: Warehouse, requests: DataFrame) -> None:
    """Erase each ``customer_unique_id`` in ``requests`` from the :func:`store_marketplace` tables.

    The delete cascades from the buyers' accounts to their orders, and on to those orders' items,
    payments, reviews and fact rows. Keys are compared as exact strings, and nulls never match.
    ``requests`` may be of any size and may contain duplicates and unknown buyers. Tables derived by
    other jobs must be rebuilt separately.

    A table is rewritten only if it changes. Orders and then accounts are deleted last, because they
    are needed to look up all other rows. The job is therefore idempotent, and a rerun completes an
    interrupted erasure.

    Older table versions still contain the erased rows. Those written by this run are purged. Files
    from other runs are never deleted: :class:`~stallwise.errors.IncompleteErasureError` lists their
    directories, and is raised on every run until their owner removes them.
    """
    spark = warehouse.spark
    scratch = Warehouse(warehouse.spark)
    enable_skew_join(spark)
    try:
        buyer_ids = scratch.store(
            "buyers", requests.select("customer_unique_id").dropna().distinct()
        )
        accounts = with_keys(warehouse.read("customers"), buyer_ids)
        buyer_orders = with_keys(
            warehouse.read("market_orders"), accounts.select("customer_id")
        )
        order_ids = scratch.store("orders", buyer_orders.select("order_id"))

        def erase_orders(table_name: str) -> None:
            if table_name == "sales_fact":
                _erase_from_sales_fact(warehouse, order_ids, scratch)
            else:
                _erase_rows(warehouse, table_name, order_ids)

        run_concurrently(spark, erase_orders, _ORDER_TABLES)
        _erase_rows(warehouse, "market_orders", order_ids)
        _erase_rows(warehouse, "customers", buyer_ids)
    finally:
        scratch.remove_own_folders()

    unpurged_dirs = [
        path for name in _PERSONAL_TABLES for path in warehouse.table(name).purge()
    ]
    if unpurged_dirs:
        raise IncompleteErasureError(unpurged_dirs)


def audit_stored_orders(warehouse: Warehouse) -> DataFrame:
    """Report what remains of each order in ``market_orders`` or a fact table, to verify an erasure.

    Returns the order's row count in each table, plus its customer ID, approval time and delivery
    time from the sales fact. These three are null if the order has no sales fact rows.
    """
    # max() on strings forces a sort-based aggregation, so count the other tables separately.
    detail_aggs = [
        F.max(name).alias(name) for name in ("customer_id", APPROVED_AT, DELIVERED)
    ]
    sales_by_order = warehouse.read("sales_fact").groupBy("order_id")
    other_tables = {
        name: alias for name, alias in _ORDER_TABLES.items() if name != "sales_fact"
    }
    tagged_rows = union_all(
        warehouse.read(name).select("order_id", F.lit(name).alias("table_name"))
        for name in ("market_orders", *other_tables)
    )
    table_col = F.col("table_name")
    is_known = F.bool_or(table_col.isin("market_orders", "order_location_prices"))
    count_aggs = [
        F.count_if(table_col == name).alias(alias)
        for name, alias in other_tables.items()
    ]
    return (
        tagged_rows.groupBy("order_id")
        .agg(is_known.alias("is_known"), *count_aggs)
        .join(
            sales_by_order.agg(F.count("*").alias("fact_rows"), *detail_aggs),
            "order_id",
            "full",
        )
        .filter("is_known or fact_rows > 0")
        .na.fill(0, list(_ORDER_TABLES.values()))
        .select(
            "order_id", *_ORDER_TABLES.values(), "customer_id", APPROVED_AT, DELIVERED
        )
    )


def _erase_rows(warehouse: Warehouse, table_name: str, keys: DataFrame) -> None:
    df = warehouse.read(table_name)
    if _contains_any_key(df, keys):
        warehouse.store(table_name, without_keys(df, keys))


def _erase_from_sales_fact(
    warehouse: Warehouse, erased_ids: DataFrame, scratch: Warehouse
) -> None:
    """Delete the erased orders and update the orders whose forward-filled values are now stale.

    Stale orders are found by comparing only the order columns, and only for orders that had nulls.
    The wide rows of all other orders are copied without a shuffle.
    """
    fact = warehouse.read("sales_fact")
    details = F.struct(*ORDER_DETAIL_COLUMNS)
    remaining = without_keys(Marketplace(warehouse.read).orders, erased_ids)
    filled = clean_orders(
        remaining.withColumn("_inherits", has_any_null(ORDER_DETAIL_COLUMNS))
    )
    expected = scratch.store(
        "due", filled.filter("_inherits").select("order_id", details.alias("_due"))
    )
    stale_candidates = split_by_key_filter(fact, expected.select("order_id")).suspects
    updates = scratch.store(
        "heirs",
        stale_candidates.select("order_id", details.alias("stored"))
        .distinct()
        .join(expected, "order_id")
        .filter(~F.col("stored").eqNullSafe(F.col("_due")))
        .select("order_id", "_due"),
    )
    if updates.isEmpty() and not _contains_any_key(fact, erased_ids):
        return
    candidates, unaffected = split_by_key_filter(
        fact, erased_ids.union(updates.select("order_id"))
    )
    corrected = (
        candidates.join(erased_ids, "order_id", "left_anti")
        .join(updates, "order_id", "left")
        .withColumns(
            {name: F.coalesce("_due", details)[name] for name in ORDER_DETAIL_COLUMNS}
        )
    )
    warehouse.store("sales_fact", unaffected.union(project(corrected, fact.columns)))


def _contains_any_key(df: DataFrame, keys: DataFrame) -> bool:
    return not with_keys(df, keys).isEmpty()
