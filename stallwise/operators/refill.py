"""Find the ranges of a forward-filled table that must be recomputed after an insert.

An inserted row is filled from the preceding row, and its values propagate only up to the next
non-null source value in each column. The table is split into partitions whose position ranges may
overlap. A few statistics per partition bound both ends of an affected range, so a single very
late-arriving row does not require scanning every row after it.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Number of equal-width position buckets. Inserted rows in the same bucket share a refill range.
_SECTIONS = 32
_BEGINNING, _END = -(2**63), 2**63 - 1


class RefillRange(NamedTuple):
    """A range of positions to read. Rows before ``first_new`` only seed the fill and don't change."""

    start: int
    first_new: int
    stop: int


def compute_partition_extents(
    unfilled_df: DataFrame,
    partition_by: Column | str,
    columns: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Return each partition's min and max position, and the last non-null position per column."""
    position = F.col(order_by)
    last_non_null_positions = [
        F.max(F.when(F.isnotnull(name), position)) for name in columns
    ]
    return unfilled_df.groupBy(partition_by).agg(
        F.min(position).alias("first_row"),
        F.max(position).alias("last_row"),
        F.array(last_non_null_positions).alias("last_values"),
    )


def find_affected_ranges(
    inserted_df: DataFrame, extents: DataFrame, columns: Sequence[str], order_by: str
) -> list[RefillRange]:
    """Return the sorted, disjoint ranges to refill after an insert.

    ``extents`` is the output of :func:`compute_partition_extents` for the existing table.
    Forward-filling these ranges together with the inserted rows gives the same values as a full
    recompute. All other rows are unaffected. Returns an empty list if either input is empty.
    """
    low, high = extents.agg(F.min("first_row"), F.max("last_row")).first()
    if low is None:
        return []
    bucket = F.width_bucket(order_by, F.lit(low), F.lit(high), _SECTIONS)
    buckets = compute_partition_extents(
        inserted_df.filter(F.isnotnull(order_by)), bucket, columns, order_by
    )
    bounds = [
        _enclosing_range(row)
        for row in sorted(buckets.collect(), key=lambda row: row.first_row)
    ]
    ranges: list[RefillRange] = []
    for current in map(
        RefillRange._make, extents.agg(*bounds).first() if bounds else []
    ):
        if ranges and current.start <= ranges[-1].stop:
            ranges[-1] = ranges[-1]._replace(stop=max(ranges[-1].stop, current.stop))
        else:
            ranges.append(current)
    return ranges


def overlaps(ranges: Iterable[RefillRange], first: Column, last: Column) -> Column:
    """Return whether the inclusive interval from ``first`` to ``last`` overlaps any range."""
    return reduce(or_, ((first <= r.stop) & (last >= r.start) for r in ranges))


def needs_refill(ranges: Iterable[RefillRange], position: Column) -> Column:
    """Return whether the row at ``position`` must be refilled from its original values."""
    return reduce(or_, (position.between(r.first_new, r.stop) for r in ranges))


def _enclosing_range(bucket_extent: Row) -> Column:
    """Build an aggregate expression for the refill range of one bucket of inserted rows.

    The range starts at the nearest partition end before the bucket. It stops at the nearest later
    end of a partition whose non-null values supersede the inserted ones.
    """
    end = F.col("last_row")
    overrides = [
        F.col("last_values")[column_index] > position
        for column_index, position in enumerate(bucket_extent.last_values)
        if position is not None
    ]
    return F.struct(
        F.max(F.when(end < bucket_extent.first_row, end).otherwise(_BEGINNING)),
        F.lit(bucket_extent.first_row),
        F.min(
            F.when(
                reduce(and_, overrides, end > bucket_extent.last_row), end
            ).otherwise(_END)
        ),
    )
