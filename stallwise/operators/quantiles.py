"""Distributed quantile computation for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.operators.ranking import running_total
from stallwise.operators.relational import unpivot_row, drop_missing

# Limits the sketch's relative rank error to 1/10,000.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    histogram: DataFrame,
    groups: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles per group from a histogram of ``value`` and ``frequency``.

    Each key in ``probabilities`` becomes a column holding the value at position p(n-1), using
    linear interpolation. ``extra_aggs`` are additional aggregates over the histogram.

    Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This
    instead computes cumulative frequencies across tasks and selects the required positions.
    """
    cumulative_df = running_total(histogram, F.col("frequency"), ["value"], groups)

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("group_total") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("running_total") > index, F.col("value").cast("double")))
            for index in (F.floor(position), F.ceil(position))
        )
        fraction = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    quantiles = [
        interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    ]
    return cumulative_df.groupBy(*groups).agg(*quantiles, *extra_aggs)


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``median_value`` per ``column_name``, omitting columns with no values."""
    cells = drop_missing(
        df.unpivot([], list(columns), "column_name", "value"), ["value"]
    )
    histogram = cells.groupBy("column_name", "value").agg(
        F.count("*").alias("frequency")
    )
    return exact_quantiles(histogram, ["column_name"], {"median_value": 0.5})


def approx_column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``value_count`` and approximate ``median_value`` per column in one scan."""
    summary = df.agg(
        *(F.count(name).alias(f"count_{name}") for name in columns),
        *(
            F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias(name)
            for name in columns
        ),
    )
    return summary.select(
        unpivot_row(
            {
                "column_name": name,
                "value_count": F.col(f"count_{name}"),
                "median_value": F.col(name),
            }
            for name in columns
        )
    )


def approx_weighted_quantiles(
    df: DataFrame, group: str, probabilities: Mapping[str, float], resolution: int = 400
) -> DataFrame:
    """Estimate quantiles of ``value`` per group, weighted by ``frequency``.

    Spark's sketch does not support weights, and replicating rows could cause unbounded growth.
    Instead, each frequency is decomposed into powers of two, with one unweighted sketch per power.
    Each sketch is then summarised by ``resolution`` evenly spaced quantiles. This leaves at most
    63 x ``resolution`` rows per group. Each estimate is an observed value whose rank error is at
    most 0.7 / ``resolution`` of the exact ``value_count``.
    """
    highest_bit = F.length(F.bin("frequency")) - 1
    frequency_bits = df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), highest_bit))
    ).filter(F.getbit("frequency", "bit") == 1)
    midpoints = ", ".join(f"{(step + 0.5) / resolution}D" for step in range(resolution))
    sketches = frequency_bits.groupBy(group, "bit").agg(
        F.expr("shiftleft(count(*), bit)").alias("weight"),
        F.expr(f"percentile_approx(value, array({midpoints}), {5 * resolution})").alias(
            "values"
        ),
    )
    group_window = Window.partitionBy(group)
    weighted_samples = (
        sketches.withColumn("value_count", F.sum("weight").over(group_window))
        .withColumn("value", F.explode("values"))
        .withColumn("share", F.col("weight") / F.col("value_count") / resolution)
        .withColumn("reached", F.sum("share").over(group_window.orderBy("value")))
    )
    estimates = [
        F.expr(f"coalesce(min(value) FILTER (WHERE reached >= {p}), max(value))").alias(
            name
        )
        for name, p in probabilities.items()
    ]
    return weighted_samples.groupBy(group, "value_count").agg(*estimates)
