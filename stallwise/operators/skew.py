"""Salted joins of multiple tables on a skewed join key.

Adaptive query execution handles skew in a plain two-table join. It cannot do so on the right side
of a left join, or in the later joins of a chain that shares one shuffle. Both fact tables need such
joins, so their hot order keys are salted here. All other keys are joined as usual.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.operators.ranking import take_first_rows
from stallwise.operators.relational import create_small_table, union_all
from stallwise.operators.sieve import split_by_key_filter
from stallwise.session import get_shuffle_partitions

# Target number of joined rows per salt bucket.
ROWS_PER_PART = 10_000
# Salt at most this many of the hottest keys, to bound the size of the broadcast lookup table.
MAX_HOT_KEYS = 10_000

_SALT_COLUMNS = ("_dealt_table", "_part")


@dataclass(frozen=True)
class DetailTable:
    """A table that may have any number of rows per join key.

    Attributes:
        rows: The DataFrame to join.
        optional: Use a left join, keeping keys that have no match in this table.
        source: The upstream DataFrame that ``rows`` derives from, if it is cheaper to count.
    """

    rows: DataFrame
    optional: bool = False
    source: DataFrame | None = None


class _HotKey(NamedTuple):
    value: object
    parts: int
    dealt_table: int


def join_details(
    base_df: DataFrame, key: str, details: Sequence[DetailTable]
) -> DataFrame:
    """Join ``base_df`` to each detail table in order, salting hot keys.

    Rows per key are counted eagerly. A key is hot if the product of its per-table counts is large,
    even when each count is small. Its rows are distributed across salt buckets in the table where
    it is most frequent, and replicated to every bucket in the other tables.
    """
    hot = _find_hot_keys(key, details)
    if not hot:
        for detail in details:
            base_df = base_df.join(
                detail.rows, key, "left" if detail.optional else "inner"
            )
        return base_df

    salted_key = [key, *_SALT_COLUMNS]
    joined_df = _add_salt(base_df, key, hot)
    for table_index, detail in enumerate(details):
        salted_df = _add_salt(detail.rows, key, hot, table_index)
        if detail.optional:
            # An empty salt bucket doesn't mean the key is unmatched, so drop its null-padded rows.
            left_joined_df = joined_df.join(
                salted_df.withColumn("_found", F.lit(True)), salted_key, "left"
            )
            is_valid = F.isnotnull("_found") | (F.col("_dealt_table") != table_index)
            joined_df = left_joined_df.filter(is_valid).drop("_found")
        else:
            joined_df = joined_df.join(salted_df, salted_key)
    return joined_df.drop(*_SALT_COLUMNS)


def _find_hot_keys(key: str, details: Sequence[DetailTable]) -> list[_HotKey]:
    keys = union_all(
        (detail.rows if detail.source is None else detail.source).select(
            key, F.lit(table_index).alias("table_no")
        )
        for table_index, detail in enumerate(details)
    )
    counts = [
        F.count_if(F.col("table_no") == table_index)
        for table_index in range(len(details))
    ]
    joined_row_count = math.prod(F.greatest(count, F.lit(1.0)) for count in counts)

    def find_skewed_groups(df: DataFrame, column: str) -> DataFrame:
        group_counts = df.groupBy(column).agg(
            joined_row_count.alias("rows"), F.array(*counts)
        )
        return group_counts.filter(F.col("rows") > ROWS_PER_PART)

    # Prefilter by hash: it is cheaper to shuffle than the key, and collisions can only overcount.
    hashed_df = keys.dropna().withColumn("_hash", F.hash(key))
    hot_hashes = find_skewed_groups(hashed_df, "_hash").select("_hash")
    hot_df = find_skewed_groups(
        split_by_key_filter(hashed_df, hot_hashes).suspects, key
    )
    # More than a few salt buckets per task would only replicate more rows.
    max_buckets = 4 * get_shuffle_partitions(keys.sparkSession)
    return [
        _HotKey(
            value,
            min(math.ceil(row_count / ROWS_PER_PART), max_buckets),
            sizes.index(max(sizes)),
        )
        for value, row_count, sizes in take_first_rows(
            hot_df, MAX_HOT_KEYS, [F.desc("rows")]
        ).collect()
    ]


def _add_salt(
    df: DataFrame, key: str, hot: Sequence[_HotKey], table_index: int | None = None
) -> DataFrame:
    """Add the salt column ``_part``: 0 for regular keys, and one or every bucket for hot keys."""
    schema = f"{key} {dict(df.dtypes)[key]}, _parts int, _dealt_table int"
    hot_key_lookup = F.broadcast(create_small_table(df.sparkSession, hot, schema))
    tagged_df = df.join(hot_key_lookup, key, "left").na.fill(
        {"_parts": 1, "_dealt_table": -1}
    )
    salts = F.sequence(F.lit(0), F.col("_parts") - 1)
    if any(hot_key.dealt_table == table_index for hot_key in hot):
        # Round-robin assignment spreads even identical rows. Sort by a content hash first, so that
        # a retried task assigns the same salts.
        is_distributed = F.col("_dealt_table") == table_index
        sorted_df = tagged_df.sortWithinPartitions(
            F.when(is_distributed, F.xxhash64(*df.columns))
        )
        tagged_df = sorted_df.withColumn("_turn", F.monotonically_increasing_id())
        salts = F.when(
            is_distributed, F.array(F.pmod("_turn", "_parts").cast("int"))
        ).otherwise(salts)
    salted_df = tagged_df.withColumn("_part", F.explode(salts)).drop("_parts", "_turn")
    # The join needs this shuffle anyway. Repartitioning explicitly stops Spark from broadcasting or
    # coalescing small inputs, which would put a hot key's join fan-out back into a single task.
    return salted_df.repartition(
        get_shuffle_partitions(df.sparkSession), key, *_SALT_COLUMNS
    )
