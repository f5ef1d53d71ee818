"""Apply an allocation plan computed from a histogram to the underlying rows."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.tables import BROADCAST_ROWS
from stallwise.operators.ranking import running_total


def with_row_index(
    df: DataFrame,
    index_col: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index within each group, distributing large groups across tasks."""
    numbered = running_total(df, F.lit(1), order_by, partition_by)
    return numbered.select(*df.columns, (F.col("running_total") - 1).alias(index_col))


def assign_to_allocations(
    items: DataFrame,
    order_by: Sequence[Column | str],
    allocations: Sequence[tuple[int, ...]],
    value_cols: Sequence[str],
) -> DataFrame:
    """Rank the items in each ``size_class`` and assign them to that class's allocations in order.

    An allocation is a tuple of a size class, an item count, and one integer per name in
    ``value_cols``. Each item gets these columns and ``place``, its zero-based position within the
    allocation.
    """
    offsets, rows = Counter(), []
    for size_class, count, *values in allocations:
        rows.append(
            (size_class, offsets[size_class], offsets[size_class] + count, *values)
        )
        offsets[size_class] += count
    column_names = ["size_class", "first_rank", "end_rank", *value_cols]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    plan = items.sparkSession.createDataFrame(pa.table(list(columns), column_names))

    rank = F.col("rank")
    return (
        with_row_index(items, "rank", order_by, ["size_class"])
        .join(F.broadcast(plan) if len(rows) <= BROADCAST_ROWS else plan, "size_class")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            *items.columns, *value_cols, (rank - F.col("first_rank")).alias("place")
        )
    )
