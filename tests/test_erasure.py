"""Tests that erasure matches a rebuild without the buyers and purges their data from all files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallwise import Marketplace, Warehouse
from stallwise.cli import main
from stallwise.operators.relational import create_label_table
from stallwise.plans.erasure import erase_buyers, audit_stored_orders, store_marketplace
from stallwise.plans.sql import load_query
from stallwise.schemas import EXPORT_SCHEMAS, ORDER_TIMESTAMP_COLUMNS
from stallwise.sources import store
from tests.comparing import assert_matches_sql, assert_rows
from tests.interruptions import stopped_at_commit
from tests.made_up import make_edge_case_tables, make_marketplace, write_tables
from tests.traffic import PADDING_BYTES, incompressible_padding, measure_shuffle_bytes

BUYERS = ["b0", "b0", "b7", "", "B3", "unknown", None]


def make_tables_without_buyers(buyers: list) -> tuple[dict, dict]:
    """Return the edge-case tables without the buyers' rows, and the deleted keys by column."""
    tables = make_edge_case_tables()
    customer_ids = {
        row[0] for row in tables["customers"] if row[1] is not None and row[1] in buyers
    }
    order_ids = {row[0] for row in tables["market_orders"] if row[1] in customer_ids}
    deleted_keys = {"customer_id": customer_ids, "order_id": order_ids}
    for name, columns in EXPORT_SCHEMAS.items():
        for i, column in enumerate(columns):
            tables[name] = [
                row
                for row in tables[name]
                if row[i] not in deleted_keys.get(column, ())
            ]
    return tables, deleted_keys


def test_interrupted_erasure_resumes_and_purges_all_buyer_data(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    requests = create_label_table(spark, "customer_unique_id", BUYERS)
    store_marketplace(awkward, warehouse)
    with stopped_at_commit("sales_fact/commits"):
        erase_buyers(warehouse, requests)
    with stopped_at_commit("market_orders/commits", after=True):
        erase_buyers(warehouse, requests)
    erase_buyers(warehouse, requests)

    expected_tables, deleted_keys = make_tables_without_buyers(BUYERS)
    for name in EXPORT_SCHEMAS:
        assert_rows(warehouse.read(name), expected_tables[name])
    expected_dir = write_tables(tmp_path / "remaining", expected_tables)
    for name in ("sales_fact", "order_location_prices"):
        assert_matches_sql(warehouse.read(name), load_query(name), expected_dir)

    files = sorted(Path(warehouse.folder).rglob("*.*"))
    for table in (pq.read_table(file) for file in files if file.suffix == ".parquet"):
        for column in deleted_keys.keys() & table.column_names:
            assert deleted_keys[column].isdisjoint(table[column].to_pylist())
    erase_buyers(warehouse, requests)
    assert sorted(Path(warehouse.folder).rglob("*.*")) == files


def test_keeps_forward_filled_orders_and_reports_other_runs_folders_without_deleting(
    spark, tmp_path, monkeypatch, capsys
):
    customer_by_order = {"a": "kept", "b": "erased", "c": None}
    market = make_marketplace(
        spark,
        market_orders=[
            {
                "order_id": order_id,
                "customer_id": customer_id,
                "file_row": ord(order_id),
            }
            for order_id, customer_id in customer_by_order.items()
        ],
        customers=[{"customer_id": "erased", "customer_unique_id": "buyer"}],
        order_items=[
            {"order_id": order_id, "product_id": "p", "seller_id": "s"}
            for order_id in "bcz"
        ],
        order_reviews=[{"order_id": order_id} for order_id in "bc"],
        sellers=[{"seller_id": "s"}],
        products=[{"product_id": "p"}],
        product_translation=[{"product_category_name": "otros"}],
    )
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    store_marketplace(market, warehouse)
    (old_fact_dir,) = warehouse.table("sales_fact").folders()
    create_label_table(spark, "customer_unique_id", ["buyer"]).write.parquet(
        str(tmp_path / "requests")
    )

    monkeypatch.setattr(store, "_own_folders", set())
    assert (
        main(
            ["erase", "--buyers", f"{tmp_path}/requests", "--output", warehouse.folder]
        )
        == 2
    )
    assert (
        old_fact_dir in capsys.readouterr().err.splitlines()
        and Path(old_fact_dir).is_dir()
    )
    assert_rows(
        audit_stored_orders(warehouse),
        [
            ("a", 0, 0, 0, 0, 1, None, None, None),
            ("c", 1, 0, 1, 1, 1, "kept", None, None),
        ],
    )


def test_shuffles_only_erased_orders_and_forward_fill_dependents(spark, as_if_large):
    id_exprs = dict.fromkeys(
        ["order_id", "customer_id", "customer_unique_id"], F.expr("string(id)")
    )
    column_exprs = {
        **id_exprs,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, F.lit("2018-01-01 00:00:00")),
        "order_status": F.when(F.col("id") != 8, incompressible_padding("id")),
        "file_row": F.col("id"),
    }
    tables = {
        name: spark.range(0, 5_000 if id_exprs.keys() & columns else 1, 1, 2).select(
            *(column_exprs.get(column, F.lit("1")).alias(column) for column in columns)
        )
        for name, columns in EXPORT_SCHEMAS.items()
    }
    warehouse = Warehouse(spark)
    requests = create_label_table(spark, "customer_unique_id", ["7"])
    store_marketplace(Marketplace.from_frames(tables), warehouse)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: erase_buyers(warehouse, requests)
    )
    assert 0 < shuffle_bytes < 0.2 * 5_000 * PADDING_BYTES
    statuses = dict(
        warehouse.read("sales_fact").select("order_id", "order_status").collect()
    )
    assert (
        len(statuses) == 4_999
        and "7" not in statuses
        and statuses["8"] == statuses["6"]
    )
