"""Ingest exports from CSV or raw strings into typed tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.parsing import quoted
from stallwise.operators import conversion, profiling
from stallwise.operators.relational import create_small_table, union_all
from stallwise.schemas import EXPORT_SCHEMAS, MONEY, ORDER_TIMESTAMP_COLUMNS
from stallwise.session import run_concurrently
from stallwise.sources import files
from stallwise.sources.exports import (
    ERROR_COLUMN,
    CsvExports,
    broken_records,
    validate_records,
)
from stallwise.sources.marketplace import Marketplace, get_table_path
from stallwise.sources.store import Warehouse

_QUARANTINE_TABLE = "quarantine/broken_records"


def load_csv_tables(
    spark: SparkSession,
    exports: CsvExports,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the nine CSV exports as typed tables and return a profile of every written column.

    No rows are dropped. Unparseable values become null and are counted in ``unreadable_count``.
    Malformed records keep the fields that could be read and are also copied to
    ``quarantine/broken_records``. If ``strict``, either problem fails the load before any write.
    """
    records = run_concurrently(
        spark, lambda name: exports.records(spark, name), EXPORT_SCHEMAS
    )
    raw_tables = run_concurrently(
        spark, lambda name: validate_records(records[name], strict), EXPORT_SCHEMAS
    )
    if strict:
        profiling.require_parseable(raw_tables)

    # Observe the raw non-null counts during the write, so the CSV files are parsed only once.
    typed_tables, observations = {}, {}
    for name, raw_df in raw_tables.items():
        if columns := conversion.get_unparsed_columns(raw_df, EXPORT_SCHEMAS[name]):
            observations[name] = Observation()
            counts = [F.count(column).alias(column) for column in columns]
            raw_df = raw_df.observe(observations[name], *counts)
        typed_tables[name] = conversion.parse_columns(raw_df, EXPORT_SCHEMAS[name])
    malformed = union_all(map(broken_records, records.values()))
    stored = Warehouse(spark, output_dir).store_all(
        {**typed_tables, _QUARANTINE_TABLE: malformed}
    )
    del stored[_QUARANTINE_TABLE]

    raw_counts = create_small_table(
        spark,
        [
            (name, *metric)
            for name, obs in observations.items()
            for metric in obs.get.items()
        ],
        "table_name string, column_name string, text_count bigint",
    )
    unparseable_count = F.coalesce(
        F.col("text_count") - F.col("non_null_count"), F.lit(0)
    )
    return (
        profiling.table_profile(stored)
        .join(raw_counts, ["table_name", "column_name"], "left")
        .withColumn("unreadable_count", unparseable_count)
        .drop("column_no", "non_null_count", "text_count")
    )


def quarantine_broken_records(
    spark: SparkSession,
    exports: CsvExports,
    table: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the valid records of one export as strings and quarantine the malformed ones.

    Malformed records go to ``quarantine/<table>_records`` with their raw text, file and verdict. If
    ``strict``, they fail the job before any write. Returns every record with its ``verdict``. Only
    the first column of a malformed record is populated, since later fields may have shifted.
    """
    records = exports.records(spark, table)
    columns = validate_records(records, strict).columns
    is_valid = F.isnull(ERROR_COLUMN)
    Warehouse(spark, output_dir).store_all(
        {
            table: records.filter(is_valid).drop(ERROR_COLUMN),
            f"quarantine/{table}_records": broken_records(records),
        }
    )
    masked_columns = [
        F.when(is_valid, F.col(quoted(name))).alias(name) for name in columns[1:]
    ]
    verdict = F.coalesce(f"{ERROR_COLUMN}.verdict", F.lit("sound")).alias("verdict")
    return records.select(columns[0], verdict, *masked_columns)


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the boundary of every state, keyed by state code."""
    return files.read_boundaries(spark, get_table_path(data_dir, "boundaries"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five timestamp columns of the orders as recorded, without filling nulls."""
    orders = Marketplace.from_folder(spark, data_dir).raw("market_orders")
    return conversion.parse_timestamps(orders, ORDER_TIMESTAMP_COLUMNS, strict=False)


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each item's price and freight to decimals. Non-numeric values become null."""
    amount_types = {"price": MONEY, "freight_value": MONEY}
    items = Marketplace.from_folder(spark, data_dir).raw("order_items")
    typed_items = conversion.cast_numeric(items, amount_types, strict=False)
    return typed_items.select("order_id", "order_item_id", *amount_types)
