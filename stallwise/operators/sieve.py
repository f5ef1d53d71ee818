"""Semi and anti joins that use a Bloom filter to avoid shuffling non-matching rows.

When the key set is too large to broadcast, a plain semi or anti join shuffles the whole table, even
if few rows match. Here a bounded-size Bloom filter rules out most rows before the shuffle. False
positives increase as the filter saturates, but there are never false negatives.

``keys`` must contain only the join key columns, with the same names and types as in ``rows``. Both
DataFrames are evaluated more than once, so they must be deterministic.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.parsing import quoted

# Maximum Bloom filter size in 64-bit words. Allows ten bits per key for three million keys.
FILTER_WORDS = 2**19


class KeyFilterSplit(NamedTuple):
    """Possible matches (``suspects``) and definite non-matches (``cleared``).

    Rows with the same key are always on the same side of the split.
    """

    suspects: DataFrame
    cleared: DataFrame


def split_by_key_filter(rows: DataFrame, keys: DataFrame) -> KeyFilterSplit:
    """Split ``rows`` using a Bloom filter built from ``keys``, without shuffling ``rows``."""
    word_index, mask = _place(keys.columns)
    bloom = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    # Spark would push a later semi or anti join below an inner or left join, but not below these.
    return KeyFilterSplit(
        rows.join(bloom, may_match, "left_semi"),
        rows.join(bloom, may_match, "left_anti"),
    )


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys`` (an exact semi join). Null keys never match."""
    return split_by_key_filter(rows, keys).suspects.join(
        keys, keys.columns, "left_semi"
    )


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys`` (an exact anti join). Null keys never match."""
    candidates_df, unmatched_df = split_by_key_filter(rows, keys)
    return unmatched_df.unionByName(candidates_df.join(keys, keys.columns, "left_anti"))


def _place(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index (from the low hash bits) and four-bit mask (from the high bits)."""
    hash_expr = f"xxhash64({', '.join(map(quoted, columns))})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    return F.expr(f"pmod({hash_expr}, {FILTER_WORDS})"), F.expr(" | ".join(bits))
