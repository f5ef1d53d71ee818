"""Partitioning of each join key's pairwise comparisons into tiles of bounded size.

Adaptive query execution splits skewed keys by input bytes, but the number of comparisons grows with
the product of the two join sides. Each side is therefore hashed into blocks, and each pair of left
and right blocks forms a *tile* that any task can process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tile has about this many rows from each side, or about a million comparisons.
BLOCK_SIZE = 1024
TILE_COLUMNS = ["left_block", "right_block"]


def assign_tiles(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` so each left/right row pair with the same key shares exactly one tile.

    Each row must have its key's positive block counts in ``left_blocks`` and ``right_blocks``.
    Rows are assigned to blocks by hashing ``node``.
    """

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    count_cols = "left_blocks", "right_blocks"
    left = left.withColumn(TILE_COLUMNS[0], hash_to_block(count_cols[0])).withColumn(
        TILE_COLUMNS[1], explode_blocks(count_cols[1])
    )
    right = right.withColumn(TILE_COLUMNS[0], explode_blocks(count_cols[0])).withColumn(
        TILE_COLUMNS[1], hash_to_block(count_cols[1])
    )
    return left.drop(*count_cols), right.drop(*count_cols)
