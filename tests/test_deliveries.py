"""Tests that ingested rows can be looked up by order ID at a fraction of the cost of a full scan."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stallwise import StoredTable
from stallwise.sources import deliveries, store
from stallwise.sources.deliveries import IncrementalStore
from tests.comparing import assert_rows
from tests.traffic import PADDING_BYTES, incompressible_padding, measure_shuffle_bytes

TABLE_SCHEMAS = dict.fromkeys(
    ["orders", "items", "payments"], "order_id string, number bigint"
)


def make_numbered_orders(spark, start: int, stop: int, step: int = 1):
    return spark.range(start, stop, step, 2).selectExpr(
        "md5(string(id)) AS order_id", "id number"
    )


def get_compressed_column_bytes(folders: list[str], columns: set[str]) -> int:
    footers = [
        pq.read_metadata(file)
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    chunks = [group.column(i) for group in row_groups for i in range(group.num_columns)]
    return sum(
        chunk.total_compressed_size
        for chunk in chunks
        if chunk.path_in_schema in columns
    )


def test_lookup_across_all_buckets_scans_few_bytes_per_order(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    history = IncrementalStore(StoredTable(spark, str(tmp_path)), TABLE_SCHEMAS)
    for start in range(0, 90_000, 30_000):
        batch_df = make_numbered_orders(spark, start, start + 30_000)
        history.add(dict.fromkeys(TABLE_SCHEMAS, batch_df), f"from {start}")
    assert len(history.placements.folders()) == 2

    lookup_df = make_numbered_orders(spark, 0, 90_000, 90)
    history.lots_of({"items": lookup_df}).explain("formatted")
    (read_schema,) = set(
        re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    )
    scanned_columns = {field.split(":")[0] for field in read_schema.split(",")}
    assert (
        get_compressed_column_bytes(history.placements.folders(), scanned_columns)
        < 16 * 90_000
    )
    assert_rows(history.rows_of({"items": lookup_df})["items"], lookup_df)


def test_lookup_handles_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        deliveries.F, "xxhash64", lambda column: F.length(column).cast("long")
    )
    history = IncrementalStore(StoredTable(spark, str(tmp_path)), TABLE_SCHEMAS)
    lookups = {
        "orders": make_numbered_orders(spark, 7, 8),
        "items": make_numbered_orders(spark, 50, 51),
    }
    assert_rows(history.rows_of(lookups)["orders"], [])

    history.add(dict.fromkeys(lookups, make_numbered_orders(spark, 0, 10)), "first")
    result = history.rows_of(lookups)
    assert_rows(result["orders"], lookups["orders"])
    assert_rows(result["items"], [])


def test_adding_batch_shuffles_order_ids_once(spark, tmp_path):
    history = IncrementalStore(StoredTable(spark, str(tmp_path)), TABLE_SCHEMAS)
    batch_df = make_numbered_orders(spark, 0, 3_000).withColumn(
        "order_id", incompressible_padding("number")
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: history.add({"orders": batch_df}, "first")
    )
    assert 0 < shuffle_bytes < 1.3 * 3_000 * PADDING_BYTES
