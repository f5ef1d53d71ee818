"""Daily time series: ``ds`` is the date, ``y`` the value and ``weight`` the observation count.

Items are scanned once, by :func:`aggregate_daily_items`. Everything else operates on one row per
date and series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 900
TARGETS = ("item_count", "day_of_month")


def aggregate_daily_items(
    items: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``item_count`` and any ``extra_aggs`` per shipping deadline date. Supports streaming."""
    dated_df = items.withColumn("ds", F.col("shipping_limit_date").cast("date"))
    daily_df = dated_df.groupBy(*keys, "ds").agg(
        F.count("ds").alias("item_count"), *extra_aggs
    )
    # Drop null dates after aggregating, since a row-level filter would parse each timestamp twice.
    return daily_df.filter(F.col("item_count") > 0)


def forecast_series(
    daily_df: DataFrame, target: str = "item_count", keys: Sequence[str] = ()
) -> DataFrame:
    """Build the time series for ``target`` from the output of :func:`aggregate_daily_items`.

    ``item_count`` covers the full date range across all series, with missing days filled with 0.
    ``day_of_month`` has one observation per item. Observations on the same day are identical, so a
    single row weighted by their count gives the same fit.
    """
    if target == "day_of_month":
        day = F.dayofmonth("ds").cast("double")
        return daily_df.select(
            *keys, "ds", day.alias("y"), F.col("item_count").alias("weight")
        )
    if target != "item_count":
        raise ValueError(f"The target must be one of {TARGETS}, not {target!r}")

    span = daily_df.agg(
        F.struct(F.min("ds").alias("first"), F.max("ds").alias("last")).alias("span")
    )
    series_spans = (
        daily_df.select(*keys).distinct().withColumn("span", span.scalar())
        if keys
        else span
    )
    date_spine = series_spans.select(
        *keys,
        explode_date_range(F.col("span.first"), F.col("span.last")),
        F.lit(0).alias("item_count"),
    )
    return (
        date_spine.union(daily_df.select(*date_spine.columns))
        .groupBy(*keys, "ds")
        .agg(F.sum("item_count").cast("double").alias("y"))
        .withColumn("weight", F.lit(1).cast("bigint"))
    )


def future_dates(daily_df: DataFrame, periods: int = HORIZON_DAYS) -> DataFrame:
    """Return the dates of a single series plus the next ``periods`` days, flagged ``is_future``."""
    last_date = F.col("last")
    future = (
        daily_df.agg(F.max("ds").alias("last"))
        .select("last", explode_date_range(last_date, F.date_add(last_date, periods)))
        .filter(F.col("ds") > last_date)
    )
    history = daily_df.select("ds", F.lit(False).alias("is_future"))
    return history.union(future.select("ds", F.lit(True)))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one ``ds`` row per day in the inclusive range, or none if either bound is null."""
    return F.explode(F.sequence(start_date, end_date)).alias("ds")
