"""Incremental storage in partitioned Parquet, indexed for selective lookups by order ID.

Order IDs are random, but an order's rows arrive at about the same time. Rows are therefore
partitioned by *lot*, the output of one task for one delivery (input batch). A narrow index table,
the *placements*, maps each order to its lots. Both data and index are ordinary partitioned tables,
so Spark's dynamic partition pruning limits what is scanned::

    rows/<table>/delivery=<id>/lot=<id>-<n>/part-*.parquet
    data/<id>/bucket=<n>/part-*.parquet      placements index: order_key, table_name, order_id, lot

Any sizeable delivery has orders in every bucket, so lookups use ``order_key``, a hash of the ID,
to avoid reading the IDs themselves. A hash collision only causes an extra lot to be scanned.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.operators.relational import create_small_table, union_all
from stallwise.operators.sieve import split_by_key_filter, with_keys
from stallwise.session import checkpoint_dataframe, run_concurrently
from stallwise.sources.filesystem import literally
from stallwise.sources.store import StoredTable, write_parquet

_NUM_BUCKETS = 32


class IncrementalStore:
    """Append-only tables loaded by delivery. ``schemas`` maps table names to DDL strings.

    A column added to a schema is null in rows from earlier deliveries.
    """

    def __init__(self, placements: StoredTable, schemas: Mapping[str, str]):
        self.placements = placements
        self._spark = placements.spark
        self._schemas = schemas

    def add(self, tables: Mapping[str, DataFrame], tag: str) -> None:
        """Append rows to the given tables, using ``tag`` as an idempotency key.

        All rows become visible when their index entries are committed. Lots from an interrupted
        attempt are not indexed, so they are never read.
        """
        if self.placements.has_applied(tag):
            return
        delivery_id = uuid.uuid4().hex
        lot_id = F.concat_ws("-", F.lit(delivery_id), F.spark_partition_id())

        def write_table(name: str) -> DataFrame:
            empty_df = create_small_table(self._spark, [], self._schemas[name])
            delivery_dir = f"{self._folder(name)}/delivery={delivery_id}"
            df = tables.get(name, empty_df).to(empty_df.schema)
            write_parquet(df.withColumn("lot", lot_id), delivery_dir, ["lot"])
            return _tag_with_table_name(self._scan(name, delivery_dir), name, "lot")

        index_entries = union_all(
            run_concurrently(self._spark, write_table, self._schemas).values()
        ).dropna()
        # Sorted duplicates compress to almost nothing, so deduplicating isn't worth a shuffle.
        # Hash keys don't compress, so drop them before the shuffle and recompute them after it.
        rebalanced_entries = (
            _add_key_and_bucket(index_entries)
            .drop("order_key")
            .hint("rebalance", "bucket")
        )
        keyed_entries = rebalanced_entries.select(_order_key().alias("order_key"), "*")
        self.placements.append(
            keyed_entries.sortWithinPartitions("bucket", "order_key"), tag, ["bucket"]
        )

    def rows_of(self, orders_by_table: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the rows of each requested table that match its given ``order_id`` values."""
        return {
            name: candidates.join(orders_by_table[name], "order_id", "left_semi")
            for name, candidates in self.candidates_of(orders_by_table).items()
        }

    def candidates_of(
        self, orders_by_table: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return :meth:`rows_of` plus possible false positives, without shuffling the rows."""
        if not self.placements.exists():
            return {
                name: create_small_table(self._spark, [], self._schemas[name])
                for name in orders_by_table
            }
        lots = checkpoint_dataframe(self.lots_of(orders_by_table))
        pruned_tables = {
            name: self.in_lots(name, lots.filter(lots.table_name == name))
            for name in orders_by_table
        }
        return {
            name: split_by_key_filter(
                pruned_tables[name], orders.select("order_id")
            ).suspects.drop("lot")
            for name, orders in orders_by_table.items()
        }

    def lots_of(self, orders_by_table: Mapping[str, DataFrame]) -> DataFrame:
        """Return the (``table_name``, ``lot``) pairs that may contain the requested orders."""
        lookup_keys = _add_key_and_bucket(
            union_all(
                _tag_with_table_name(orders, name)
                for name, orders in orders_by_table.items()
            )
        )
        index_entries = _prune_partitions(self.placements.read(), lookup_keys, "bucket")
        matched_entries = with_keys(
            index_entries, lookup_keys.select("order_key", "table_name")
        )
        return matched_entries.select("table_name", "lot").distinct()

    def in_lots(self, name: str, lots: DataFrame) -> DataFrame:
        """Read a table's rows from the given lots, including the ``lot`` column."""
        return _prune_partitions(self._scan(name, self._folder(name)), lots, "lot")

    def _folder(self, name: str) -> str:
        return f"{self.placements.path}/rows/{name}"

    def _scan(self, name: str, path: str) -> DataFrame:
        schema = f"{self._schemas[name]}, delivery string, lot string"
        return self._spark.read.schema(schema).parquet(literally(path)).drop("delivery")


def _tag_with_table_name(df: DataFrame, table_name: str, *columns: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), "order_id", *columns)


def _order_key() -> Column:
    return F.xxhash64("order_id")


def _add_key_and_bucket(df: DataFrame) -> DataFrame:
    key = _order_key()
    return df.select(
        key.alias("order_key"), "*", F.pmod(key, _NUM_BUCKETS).alias("bucket")
    )


def _prune_partitions(
    df: DataFrame, lookup_keys: DataFrame, partition_column: str
) -> DataFrame:
    """Semi-join on a partition column to trigger dynamic partition pruning.

    Pruning needs a filtered, broadcast build side. The broadcast has at most one row per partition.
    """
    partition_values = lookup_keys.groupBy(partition_column).count().filter("count > 0")
    return df.join(F.broadcast(partition_values), partition_column, "left_semi")
