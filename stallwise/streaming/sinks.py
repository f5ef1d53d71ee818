"""Streaming sinks with exactly-once semantics across restarts.

Spark replays the last micro-batch after a restart. Its file sink detects replays natively; writes
to a stored table are made idempotent by tagging each one with its batch id.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stallwise.session import default_settings, is_local, enable_skew_join
from stallwise.sources.deliveries import IncrementalStore
from stallwise.sources.store import StoredTable

# Late rows are never dropped, so state grows with key cardinality and must be kept off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """Running streaming queries and a function that reads their current output."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return their output. If one fails, stop them all."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Starting the same job on the same folder resumes them."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """Output location, checkpoint location and trigger for streaming queries.

    Attributes:
        folder: Root directory, with tables at ``<name>`` and checkpoints at ``progress/<name>``.
        every: Trigger interval, such as ``"1 minute"``. If omitted, a stream processes the
            available files and terminates, which suits scheduled runs.
    """

    folder: str
    every: str | None = None

    def table(self, spark: SparkSession, name: str) -> StoredTable:
        """Return a stored table for which the calling stream must be the only writer."""
        return StoredTable(spark, f"{self.folder}/{name}", sole_writer=True)

    def kept_rows(
        self, spark: SparkSession, name: str, schemas: Mapping[str, str]
    ) -> IncrementalStore:
        """Return state tables, stored next to the checkpoints, for later joins on order id."""
        return IncrementalStore(self.table(spark, f"progress/{name}"), schemas)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[StoredTable, DataFrame, str], None],
    ) -> LiveTable:
        """Call ``write_batch(table, batch, tag)`` for each micro-batch of new or updated rows."""
        table = self.table(df.sparkSession, name)
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write_batch(table, batch, f"batch-{batch_id}")
        )
        reader = StoredTable(table.spark, table.path)
        return LiveTable((self._start(name, df, writer),), reader.read)

    def append(self, name: str, df: DataFrame) -> LiveTable:
        """Append every row to a Parquet directory."""
        spark = df.sparkSession
        path = f"{self.folder}/{name}"
        query = self._start(
            name, df, df.writeStream.format("parquet").option("path", path)
        )
        return LiveTable((query,), lambda: spark.read.schema(df.schema).parquet(path))

    def upsert(
        self, name: str, aggregates: DataFrame, key_columns: Sequence[str]
    ) -> LiveTable:
        """Upsert a streaming aggregation into a stored table, writing only the updated groups."""

        def write_batch(table: StoredTable, updates: DataFrame, tag: str) -> None:
            if table.has_applied(tag):
                # Spark only updates its state store when the batch is evaluated.
                updates.write.format("noop").mode("append").save()
            else:
                table.upsert(updates, key_columns, tag)

        return self.each_batch(name, aggregates, write_batch)

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        key_columns: Sequence[str],
    ) -> LiveTable:
        """Add each micro-batch's sums from ``aggregate_batch`` to a table of running totals.

        Intended for small aggregates that join large tables. Unlike a streaming aggregation, each
        micro-batch runs as a batch job, which can pre-aggregate before joins and split skewed keys.
        """

        def write_batch(table: StoredTable, batch: DataFrame, tag: str) -> None:
            increments = aggregate_batch(batch)
            totals = (
                _merge_totals(table.read(), increments, key_columns)
                if table.exists()
                else increments
            )
            table.upsert(totals, key_columns, tag)

        return self.each_batch(name, df, write_batch)

    def _start(
        self, name: str, df: DataFrame, writer: DataStreamWriter
    ) -> StreamingQuery:
        spark = df.sparkSession
        settings = dict(_ROCKSDB_STATE_CONF)
        if is_local(spark):
            # Each partition opens its own state stores, so the default 200 would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/progress/{name}"
        enable_skew_join(spark)
        with default_settings(spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def _merge_totals(
    existing: DataFrame, increments: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys present in ``increments``."""
    totals = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name not in key_columns
    ]
    return (
        increments.withColumn("_changed", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(*totals, F.bool_or("_changed").alias("_changed"))
        .filter("_changed")
        .drop("_changed")
    )
