"""Compute the historical daily backlog of orders awaiting delivery.

An order may stay open for years, so orders are never exploded by day. They are aggregated into
daily deltas per state, and running totals use only that table, which is no larger than the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.operators.relational import unpivot_row
from stallwise.schemas import DELIVERED, ESTIMATED_DELIVERY_AT, PURCHASED_AT

# Orders with these statuses are not awaiting delivery, even if no delivery is recorded.
SETTLED_STATUSES = ("delivered", "canceled", "unavailable")


def order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return open and overdue counts and the oldest order's age by ``ds`` and customer ``state``.

    An order is open from its purchase date to the day before delivery or, if undelivered, to the
    latest purchase date in the data. It is overdue from its estimated delivery date on. Orders with
    an unknown state are grouped under null. Days on which a state has no open orders are omitted.
    """
    purchases = orders.filter(F.isnotnull(PURCHASED_AT))
    cutoff_day = F.lit(
        purchases.agg(F.max(_epoch_day(PURCHASED_AT)) + 1).first()[0]
    ).cast("int")
    is_settled = F.col("order_status").isin(*SETTLED_STATUSES).eqNullSafe(True)
    open_intervals = (
        purchases.filter(F.isnotnull(DELIVERED) | ~is_settled)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select(
            F.col("customer_state").alias("state"),
            _epoch_day(PURCHASED_AT).alias("opened"),
            _epoch_day(ESTIMATED_DELIVERY_AT).alias("promised"),
            F.least(_epoch_day(DELIVERED), cutoff_day).alias("closed"),
        )
        .filter("opened < closed")
    )
    return _accumulate_backlog(_daily_changes(open_intervals))


def _epoch_day(timestamp_column: str) -> Column:
    return F.unix_date(F.col(timestamp_column).cast("date"))


def _daily_changes(open_intervals: DataFrame) -> DataFrame:
    """Compute count deltas per state and ``day``, and the latest close of that day's purchases."""
    is_late = (F.col("promised") < F.col("closed")).eqNullSafe(True).cast("int")
    events = [
        (F.col("opened"), 1, 0, F.col("closed")),
        (F.when(is_late == 1, F.greatest("opened", "promised")), 0, 1, None),
        (F.col("closed"), -1, -is_late, None),
    ]
    columns = ("day", "open_orders", "overdue_orders", "closed")
    return (
        open_intervals.select(
            "state", unpivot_row(dict(zip(columns, event)) for event in events)
        )
        .filter(F.isnotnull("day"))
        .groupBy("state", "day")
        .agg(
            *(F.sum(name).alias(name) for name in columns[1:3]),
            F.max("closed").alias("closed"),
        )
    )


def _accumulate_backlog(deltas: DataFrame) -> DataFrame:
    """Compute running totals of the deltas and the oldest order's age for days with open orders.

    A purchase day has the oldest open order from when all earlier orders close until its own do.
    These intervals never overlap, and together they cover exactly the days with an open order.
    """
    state_window = Window.partitionBy("state").orderBy("day")
    prev_max_closed = F.max("closed").over(
        state_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start, closed = F.col("start"), F.col("closed")
    interval_days = F.when(start < closed, F.sequence(start, closed - 1)).otherwise(
        F.array()
    )
    count_columns = ("open_orders", "overdue_orders")
    return (
        deltas.withColumn("start", F.greatest("day", prev_max_closed))
        # Append a null to preserve the delta row alongside the exploded days of its interval.
        .withColumn(
            "waiting", F.explode(F.array_append(interval_days, F.lit(None).cast("int")))
        )
        .select(
            "state",
            F.coalesce("waiting", "day").alias("day"),
            *(
                F.when(F.isnull("waiting"), F.col(name)).alias(name)
                for name in count_columns
            ),
            (F.col("waiting") - deltas["day"]).alias("oldest_days"),
        )
        .withColumns({name: F.sum(name).over(state_window) for name in count_columns})
        .filter(F.isnotnull("oldest_days"))
        .select(
            F.date_from_unix_date("day").alias("ds"),
            "state",
            *count_columns,
            "oldest_days",
        )
    )
