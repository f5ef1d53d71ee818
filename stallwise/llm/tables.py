"""Intermediate tables in the shared scratch directory, and common guards for the operators.

Materialising a table serves three purposes: it survives executor loss, it gives the planner an
accurate size, and it lets adaptive query execution split skewed keys in the next join, which Spark
does not do when one side of the join comes directly from an aggregation.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.batches import limit_batch_bytes
from stallwise.session import default_settings, new_scratch_dir, enable_skew_join
from stallwise.sources.filesystem import literally

Store = Callable[[DataFrame], DataFrame]

BROADCAST_ROWS = 1_000_000

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new shared scratch directory and read it back."""
    return _materialise_to_parquet(df, new_scratch_dir(df.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    scratch_dir = new_scratch_dir(spark)
    table_ids = itertools.count()
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield lambda df: _materialise_to_parquet(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        fs.delete(hadoop_path, True)


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    enable_skew_join(spark)
    limit_batch_bytes(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literally(path))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON sorts first.

    Uniqueness is checked first to avoid shuffling a table that has no duplicate ids.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row = F.struct("*")
    first_row = F.min_by(row, F.to_json(row, {"ignoreNullFields": "false"}))
    return df.groupBy(key).agg(first_row.alias("row")).select("row.*")
