"""Aggregate expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from stallwise.functions.parsing import quoted


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def count_total(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def pooled_mean(total: Column | str, count: Column | str) -> Column:
    """Compute the overall mean from partial sums and counts; null if the total count is 0."""
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def money_mean(amount: Column | str) -> Column:
    """Average the non-null amounts in double precision; ``avg`` would round to six decimals."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def last_value_by(column: str, order_by: str) -> Column:
    """Return the last non-null value of ``column``, ordered by ``order_by``."""
    value = quoted(column)
    return F.expr(
        f"max_by({value}, {quoted(order_by)}) FILTER (WHERE {value} IS NOT NULL)"
    )


def share_of_total(measure: str, *partition_cols: str) -> Column:
    """Return each row's share of its group total. Intended for pre-aggregated rows."""
    return F.col(measure) / F.sum(measure).over(Window.partitionBy(*partition_cols))
