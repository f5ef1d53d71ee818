"""Check that an incrementally refreshed sales fact table matches a full rebuild."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallwise.errors import ColumnTypeMismatchError, DuplicateOrderError
from stallwise.operators.facts import FACT_COLUMNS
from stallwise.operators.relational import project
from stallwise.plans.refresh import INCREMENTAL_TABLES, SalesFactRefresh
from stallwise.plans.sql import load_query
from stallwise.schemas import CATEGORY, EXPORT_SCHEMAS, ORDER_TIMESTAMP_COLUMNS
from tests.comparing import assert_matches_sql, assert_rows
from tests.interruptions import stopped_at_commit, unreadable
from tests.made_up import make_marketplace, make_raw_table
from tests.traffic import PADDING_BYTES, incompressible_padding, measure_shuffle_bytes


@pytest.fixture
def catalogue(spark):
    return make_marketplace(
        spark,
        sellers=[{"seller_id": "1"}],
        products=[{"product_id": "1"}],
        product_translation=[{"product_category_name": "otros"}],
    )


@pytest.fixture
def orders(spark):
    """Return a factory for batches of sequential orders, each with one item, review and payment."""

    def make_batch(start_id: int, count: int, num_partitions: int = 1):
        exprs = {"order_id": "string(id)", "file_row": "id"}
        return {
            name: spark.range(start_id, start_id + count, 1, num_partitions).selectExpr(
                *(
                    f"{exprs.get(column, repr('1'))} AS {column}"
                    for column in EXPORT_SCHEMAS[name]
                )
            )
            for name in INCREMENTAL_TABLES
        }

    return make_batch


def test_out_of_order_batches_with_failures_and_replays_match_full_rebuild(
    spark, awkward, awkward_dir, tmp_path
):
    def make_batch(bucket: int):
        tables = awkward.raw_tables(INCREMENTAL_TABLES)
        return {
            name: df.filter(F.pmod(F.hash("*"), 3) == bucket)
            for name, df in tables.items()
        }

    refresh = SalesFactRefresh(spark, awkward, str(tmp_path))
    refresh.apply("monday", make_batch(0))
    with stopped_at_commit("history/deliveries/commits"):
        refresh.apply("tuesday", make_batch(1))
    with stopped_at_commit("sales_fact/commits"):
        refresh.apply("tuesday", make_batch(1))
    assert refresh.fact.latest_tag() == "monday"

    resumed = SalesFactRefresh(spark, awkward, str(tmp_path))
    resumed.apply("tuesday", make_batch(1))
    resumed.apply("wednesday", make_batch(2))
    data_dirs = resumed.fact.folders()
    resumed.apply("tuesday", make_batch(1))
    assert resumed.fact.folders() == data_dirs
    assert_matches_sql(resumed.fact.read(), load_query("sales_fact"), awkward_dir)


def test_late_order_rewrites_only_orders_forward_filled_from_it(spark):
    statuses = {"a": "shipped", "c": None, "d": None, "e": "delivered", "f": None}
    market = make_marketplace(
        spark,
        market_orders=[
            {"order_id": order_id, "order_status": status, "file_row": ord(order_id)}
            for order_id, status in statuses.items()
        ],
        order_items=[
            {"order_id": order_id, "product_id": "p", "seller_id": "s"}
            for order_id in statuses
        ],
        order_reviews=[{"order_id": order_id} for order_id in statuses],
        sellers=[{"seller_id": "s"}],
        products=[{"product_id": "p"}],
        product_translation=[{"product_category_name": "otros", CATEGORY: "other"}],
    )
    refresh = SalesFactRefresh(spark, market)
    refresh.apply(
        "first", market.raw_tables(["market_orders", "order_items", "order_reviews"])
    )

    def apply_and_read_changes(batch_id: str, table_name: str, *rows: dict):
        refresh.apply(batch_id, {table_name: make_raw_table(spark, table_name, *rows)})
        return spark.read.parquet(refresh.fact.folders()[-1]).select(
            "order_id", "order_status"
        )

    late_order = {"order_id": "b", "order_status": "canceled", "file_row": ord("b")}
    assert_rows(
        apply_and_read_changes("late order", "market_orders", late_order),
        [("c", "canceled"), ("d", "canceled")],
    )
    assert_rows(
        apply_and_read_changes("late review", "order_reviews", {"order_id": "f"}),
        [("f", "delivered")] * 2,
    )
    assert_rows(apply_and_read_changes("nothing", "payments"), [])
    assert refresh.fact.read().count() == 6
    with pytest.raises(ValueError, match="sellers"):
        refresh.apply("wrong", market.raw_tables(["sellers"]))


def test_small_batch_prunes_partitions_and_rejects_duplicate_orders(
    spark, as_if_large, configure, catalogue, orders, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "12"})
    refresh = SalesFactRefresh(spark, catalogue, str(tmp_path))
    refresh.apply("opening", orders(0, 20_000, num_partitions=20))
    refresh.apply("recent", orders(20_000, 100))

    def count_rows(files: list[Path]) -> int:
        return sum(pq.read_metadata(file).num_rows for file in files)

    def has_required_orders(file: Path) -> bool:
        order_ids = pq.ParquetFile(file).read(["order_id"])["order_id"].to_pylist()
        return not {"5", "20099"}.isdisjoint(order_ids)

    history_dir = tmp_path / "history" / "deliveries"
    skippable_files = [
        file
        for file in history_dir.glob("rows/**/*.parquet")
        if not has_required_orders(file)
    ]
    assert count_rows(skippable_files) > 0.9 * 4 * 20_100
    with unreadable(skippable_files):
        refresh.apply(
            "today", orders(20_100, 10) | {"payments": orders(5, 1)["payments"]}
        )

    with pytest.raises(DuplicateOrderError, match="Order 7 "):
        refresh.apply("again", orders(7, 1))

    index_files = list(history_dir.glob("data/*/bucket=*/*.parquet"))
    required_buckets = {
        file.parent.name for file in index_files if has_required_orders(file)
    }
    skippable_files = [
        file for file in index_files if file.parent.name not in required_buckets
    ]
    assert count_rows(skippable_files) > 0.9 * count_rows(index_files)
    with unreadable(skippable_files):
        refresh.apply("after", {"payments": orders(5, 1)["payments"]})
    assert refresh.fact.read().count() == 20_110 + 2


def test_very_late_order_reads_only_files_with_adjacent_export_rows(
    spark, configure, catalogue, orders, tmp_path
):
    def make_batch(condition: str, status_expr: str):
        tables = {
            name: df.filter(condition)
            for name, df in orders(0, 6_010, num_partitions=2).items()
        }
        orders_df = tables["market_orders"].withColumn(
            "order_status", F.expr(status_expr)
        )
        return tables | {"market_orders": orders_df}

    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    is_late = "int(order_id) = 50 OR int(order_id) >= 6000"
    refresh = SalesFactRefresh(spark, catalogue, str(tmp_path))
    configure({"spark.sql.shuffle.partitions": "30", coalesce_key: "false"})
    refresh.apply(
        "opening",
        make_batch(f"NOT ({is_late})", "if(file_row IN (51, 52), NULL, 'early')"),
    )
    configure({coalesce_key: "true"})

    files = list(tmp_path.glob("history/deliveries/rows/market_orders/**/*.parquet"))
    row_numbers = {
        file: pq.ParquetFile(file).read()["file_row"].to_pylist() for file in files
    }
    skippable_files = [
        file for file in files if {49, 53, 5_999}.isdisjoint(row_numbers[file])
    ]
    assert len(skippable_files) > 0.9 * len(files)
    with unreadable(skippable_files):
        refresh.apply("today", make_batch(is_late, "'late'"))
    changed = refresh.fact.read().filter("order_status = 'late'").select("order_id")
    assert_rows(
        changed, [(str(order_id),) for order_id in (50, 51, 52, *range(6_000, 6_010))]
    )


def test_next_batch_recovers_interrupted_batch(spark, catalogue, orders):
    refresh = SalesFactRefresh(spark, catalogue)
    next_batch = orders(2, 1)
    next_batch["market_orders"] = next_batch["market_orders"].replace(
        "1", None, "order_status"
    )
    with stopped_at_commit("history/deliveries/commits", after=True):
        refresh.apply("first", orders(0, 2))
    refresh.apply("second", next_batch)
    assert_rows(
        refresh.fact.read().select("order_id", "order_status"), zip("012", "111")
    )


def test_schema_evolution_allows_adding_and_omitting_extra_columns(
    spark, catalogue, orders, tmp_path
):
    def apply_batch(batch_id: str, batch: dict, **extra_exprs: list[str]):
        extended_catalogue = catalogue.replace(
            products=catalogue.products.withColumn("code", F.lit("007"))
        )
        refresh = SalesFactRefresh(spark, extended_catalogue, str(tmp_path))
        tables = {
            name: batch[name].selectExpr("*", *extra_exprs.get(name, []))
            for name in batch
        }
        refresh.apply(batch_id, tables)
        return refresh.fact

    apply_batch(
        "first",
        orders(0, 2),
        market_orders=["'v' || order_id AS version"],
        order_reviews=["array(1, 2) AS `lot.no`", "NULL AS note"],
    )
    second_batch = orders(2, 1) | {"order_items": orders(1, 2)["order_items"]}
    with pytest.raises(
        ColumnTypeMismatchError, match="market_orders.VERSION was STRING and is now INT"
    ):
        apply_batch(
            "second", second_batch, market_orders=["1 AS refused", "1 AS VERSION"]
        )
    extra_exprs = {"order_items": ["'' AS Version", "'12,5' AS review_class"]}
    data_dirs = apply_batch("second", second_batch, **extra_exprs).folders()
    fact = apply_batch(
        "second", second_batch, payments=["1 AS too_late"], **extra_exprs
    )

    extra_columns = [
        "code",
        "version",
        "lot.no",
        "order_items_Version",
        "order_items_review_class",
    ]
    assert (fact.folders(), fact.read().columns) == (
        data_dirs,
        [*FACT_COLUMNS, *extra_columns],
    )
    assert_rows(
        project(fact.read(), ["order_id", *extra_columns]),
        [
            ("0", "007", "v0", [1, 2], None, None),
            ("1", "007", "v1", [1, 2], None, None),
            ("1", "007", "v1", [1, 2], "", "12,5"),
            ("2", "007", None, None, "", "12,5"),
        ],
    )


def test_catalogue_change_inserts_updates_and_deletes_only_affected_orders(
    spark, tmp_path
):
    item_by_order = {"same": "pa", "moved": "pb", "waiting": "pc", "renamed": "qa"}
    items = [*item_by_order.items(), ("mixed", "pa"), ("mixed", "pb")]
    market = make_marketplace(
        spark,
        market_orders=[
            {"order_id": order_id, "file_row": i}
            for i, order_id in enumerate(dict(items))
        ],
        order_items=[
            {"order_id": order_id, "product_id": p, "seller_id": s}
            for order_id, (p, s) in items
        ],
        order_reviews=[{"order_id": order_id} for order_id in dict(items)],
        products=[
            {"product_id": "p", "product_category_name": "velas"},
            {"product_id": "q"},
        ],
    )

    def make_catalogue(otros_translation: str, **seller_states: str):
        sellers = [
            {"seller_id": seller_id, "seller_state": state}
            for seller_id, state in seller_states.items()
        ]
        translations = {"velas": "candles", "otros": otros_translation}
        translation_rows = [
            {"product_category_name": name, CATEGORY: translations[name]}
            for name in translations
        ]
        return market.replace(
            sellers=make_raw_table(spark, "sellers", *sellers),
            product_translation=make_raw_table(
                spark, "product_translation", *translation_rows
            ),
        )

    refresh = SalesFactRefresh(
        spark, make_catalogue("other", a="AA", b="BB"), str(tmp_path)
    )
    refresh.apply("first", market.raw_tables(INCREMENTAL_TABLES))
    refresh.change_catalogue(
        "first", catalogue_v2 := make_catalogue("sundries", a="AA", b="XX", c="CC")
    )
    written = spark.read.parquet(refresh.fact.folders()[-1])
    assert_rows(
        written.select("order_id", "seller_state", CATEGORY),
        [
            ("moved", "XX", "candles"),
            ("waiting", "CC", "candles"),
            ("renamed", "AA", "sundries"),
            ("mixed", "AA", "candles"),
            ("mixed", "XX", "candles"),
        ],
    )

    catalogue_v3 = make_catalogue("sundries", a="AA", c="CC")
    tax_id = F.when(F.col("seller_id") == "c", "007")
    catalogue_v3 = catalogue_v3.replace(
        sellers=catalogue_v3.sellers.withColumn("tax.id", tax_id)
    )
    with stopped_at_commit("sales_fact/commits"):
        refresh.change_catalogue("withdrawal", catalogue_v3)
    assert refresh.fact.read().count() == 6
    resumed = SalesFactRefresh(spark, catalogue_v2, str(tmp_path))
    resumed.change_catalogue("withdrawal", catalogue_v3)
    data_dirs = resumed.fact.folders()
    refresh.change_catalogue("withdrawal", catalogue_v3)
    assert refresh.fact.folders() == data_dirs

    late_reviews = make_raw_table(
        spark, "order_reviews", {"order_id": "moved"}, {"order_id": "waiting"}
    )
    refresh.apply("second", {"order_reviews": late_reviews})
    assert_rows(
        project(refresh.fact.read(), ["order_id", "tax.id"]),
        [("same", None), ("renamed", None), ("mixed", None), *[("waiting", "007")] * 2],
    )


def test_removing_seller_shuffles_only_its_orders(
    spark, as_if_large, catalogue, orders
):
    batch = orders(0, 3_000)
    seller_id = F.expr("if(int(order_id) % 100 = 0, '2', '1')")
    exprs = {"seller_id": seller_id, "note": incompressible_padding("order_id")}
    batch["order_items"] = batch["order_items"].withColumns(exprs)
    sellers = make_raw_table(spark, "sellers", {"seller_id": "1"}, {"seller_id": "2"})
    refresh = SalesFactRefresh(spark, catalogue.replace(sellers=sellers))
    refresh.apply("first", batch)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh.change_catalogue("withdrawal", catalogue)
    )
    assert 0 < shuffle_bytes < 0.2 * 3_000 * PADDING_BYTES
    expected = [(str(order_id),) for order_id in range(3_000) if order_id % 100]
    assert_rows(refresh.fact.read().select("order_id"), expected)


def test_sparse_late_orders_do_not_shuffle_unaffected_orders(
    spark, as_if_large, catalogue, orders
):
    tables = orders(0, 5_000)
    timestamps = dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, F.lit("2018-01-01 00:00:00"))
    customer_id = F.when(
        F.col("file_row") % 100 != 1, incompressible_padding("order_id")
    )
    tables["market_orders"] = tables["market_orders"].withColumns(
        timestamps | {"customer_id": customer_id}
    )
    first_batch, late_batch = (
        {
            name: df.filter(f"int(order_id) % 100 {comparison} 0")
            for name, df in tables.items()
        }
        for comparison in (">", "=")
    )
    refresh = SalesFactRefresh(spark, catalogue)
    refresh.apply("first", first_batch)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh.apply("late", late_batch)
    )
    assert 0 < shuffle_bytes < 0.5 * 5_000 * PADDING_BYTES
    fill_sources = spark.range(5_000).selectExpr(
        "string(id) AS order_id", "id - int(id % 100 = 1) AS id"
    )
    actual = refresh.fact.read().select("order_id", "customer_id")
    assert_rows(actual, fill_sources.select("order_id", incompressible_padding("id")))
