"""Test helpers for measuring shuffle size and padding rows with synthetic text."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PADDING_BYTES = 1024


def incompressible_padding(column: str) -> Column:
    """Return padding that is unique per column value and resists shuffle compression."""
    salted_cols = (
        F.concat_ws("/", column, F.lit(salt)) for salt in range(PADDING_BYTES // 128)
    )
    return F.concat(*(F.sha2(col, 512) for col in salted_cols))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written, read from Spark's event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as event_log:
            task_metrics = [json.loads(line).get("Task Metrics") for line in event_log]
    return sum(
        m["Shuffle Write Metrics"]["Shuffle Bytes Written"] for m in task_metrics if m
    )
