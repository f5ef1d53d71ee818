"""Sorting, top-N and ranking. Rows sort by measure descending, nulls last, with ties broken by key.

Choose a function based on the number of rows to rank:

* :func:`rank_report` for small aggregated reports, such as by state or category;
* :func:`top_rows` and :func:`top_rows_per_group` for the top N rows of a table of any size;
* :func:`rank_all` for every row of a table that grows with the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.session import checkpoint_dataframe


def ranking_order(measure: str, key: str) -> list[Column]:
    """Return the sort order shared by all rankings."""
    return [F.desc_nulls_last(measure), F.asc(key)]


def sort_rows(
    df: DataFrame, measure: str, key: str, descending: bool = True
) -> DataFrame:
    """Sort globally by ``measure``, with nulls last and ties broken by ``key``."""
    return df.orderBy(
        ranking_order(measure, key) if descending else [F.asc_nulls_last(measure), key]
    )


def take_first_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task emits at most ``n`` rows."""
    return df.orderBy(*order_by).limit(n)


def rank_report(report: DataFrame, measure: str, key: str) -> DataFrame:
    """Add ``rank_no`` to a small aggregated report."""
    window = Window.orderBy(ranking_order(measure, key))
    return report.withColumn("rank_no", F.row_number().over(window))


def top_rows(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank_no``."""
    return rank_report(
        take_first_rows(df, n, ranking_order(measure, key)), measure, key
    )


def top_rows_per_group(
    df: DataFrame, group: str, measure: str, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank_no``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(group).orderBy(ranking_order(measure, key))
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= n
    )


def rank_all(
    df: DataFrame, measure: str, key: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no`` to every row. Scales to groups of any size."""
    ranked_df = running_total(df, F.lit(1), ranking_order(measure, key), groups)
    return ranked_df.drop("group_total").withColumnRenamed("running_total", "rank_no")


def running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of a positive ``amount`` to each row.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    evenly and summed within each partition, and only the partition totals are combined. Range
    boundaries come from a random sample, so the partitioned data is checkpointed: both downstream
    branches and any retried tasks must see the same boundaries.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*groups, *order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_group": F.struct(*groups, F.lit(0))}
        )
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions > 1:
        offsets = F.broadcast(_sum_other_partitions(partitioned_df, amount))
        joined_df = partitioned_df.join(offsets, ["_slice", "_group"], "left")
        with_offsets = joined_df.repartitionById(num_partitions, "_slice")
    else:
        # Adaptive query execution determined that all rows fit in a single partition.
        with_offsets = partitioned_df.coalesce(1).withColumns(
            {"_before": F.lit(0), "_elsewhere": F.lit(0)}
        )

    local_window = Window.partitionBy("_slice", "_group")
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_offsets.withColumn(
            "running_total",
            F.sum(amount).over(running_window) + F.zeroifnull("_before"),
        )
        .withColumn(
            "group_total", F.sum(amount).over(local_window) + F.zeroifnull("_elsewhere")
        )
        .drop("_slice", "_group", "_before", "_elsewhere")
    )


def _sum_other_partitions(partitioned_df: DataFrame, amount: Column) -> DataFrame:
    """For each group and partition, sum ``amount`` over preceding partitions and over all others.

    Only a partition's first and last groups can span other partitions, so the result has at most
    two rows per partition and is safe to broadcast.
    """
    group_window = Window.partitionBy("_group")
    subtotal = F.col("amount")
    return (
        partitioned_df.groupBy("_slice", "_group")
        .agg(F.sum(amount).alias("amount"))
        .withColumn(
            "_before", F.sum(subtotal).over(group_window.orderBy("_slice")) - subtotal
        )
        .withColumn("_elsewhere", F.sum(subtotal).over(group_window) - subtotal)
        .filter(F.col("_elsewhere") > 0)
        .drop("amount")
    )
