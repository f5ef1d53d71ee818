"""Document sharding by best-fit-decreasing bin packing, keeping identical texts together.

Groups are processed from largest to smallest, and each is assigned to the shard with the least free
space that fits it. Groups of the same size are interchangeable, so the packing is planned on a size
histogram. The groups are then ranked across the cluster and assigned according to that plan.
"""

import bisect
import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.dealing import assign_to_allocations, with_row_index
from stallwise.llm.expressions import sanitised_text
from stallwise.llm.tables import deduplicate_by_id, temporary_tables

# Sizes are rounded up to this many significant bits, which adds under 0.05% and limits the
# histogram to 2,048 rows for each doubling of the size.
_SIZE_BITS = 12

Histogram = Sequence[tuple[int, int]]
# (group size, number of groups, target shard)
Allocation = tuple[int, int, int]


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    row_bytes: int = 16,
) -> DataFrame:
    """Return the ``size`` and the zero-based ``shard`` and ``slot`` of each ``doc_id``.

    With ``capacity``, use as few shards of that many bytes as the heuristic can. With ``shards``,
    lower the capacity as far as that shard count allows, then move groups from the fullest shards
    to the emptiest until no move improves the balance.

    The size is the UTF-8 length of the text plus ``row_bytes``; null counts as empty. Identical
    texts share a shard and get consecutive slots ordered by id. A group or single text that exceeds
    the capacity gets its own shard. Groups of equal size are ordered by digest, so the result is
    deterministic. Rows with a null id are dropped, the rest are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    if (capacity is None) == (shards is None) or min(
        capacity or shards or 0, row_bytes
    ) < 1:
        raise ValueError(
            "Give either a capacity or a number of shards; sizes must be positive"
        )
    docs = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", sanitised_text()
    )

    with temporary_tables(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(
                "doc_id",
                (F.octet_length("text").cast("long") + row_bytes).alias("size"),
                F.unhex(F.md5("text")).alias("group"),
            )
        )
        groups = store(
            doc_sizes.groupBy("group").agg(
                _round_up_size(F.sum("size")).alias("size_class")
            )
        )
        histogram = sorted(
            map(tuple, groups.groupBy("size_class").count().collect()), reverse=True
        )
        allocations = (
            best_fit_decreasing(histogram, capacity)
            if capacity
            else pack_balanced_shards(histogram, shards)
        )

        group_shards = assign_to_allocations(groups, ["group"], allocations, ["shard"])
        doc_shards = doc_sizes.join(group_shards, "group").select(
            *doc_sizes.columns, F.col("shard").cast("int")
        )
        return with_row_index(
            store(doc_shards), "slot", ["group", "doc_id"], ["shard"]
        ).drop("group")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``.

    Existing ``shard`` and ``slot`` columns are replaced, and all others are preserved. A large
    shard is written by multiple tasks.
    """
    doc_slots = assignment.select("doc_id", "shard", "slot")
    (
        deduplicate_by_id(docs.drop("shard", "slot"))
        .join(doc_slots, "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Allocation]:
    """Pack groups into shards, given a histogram sorted by descending size.

    After receiving a group, a shard is an even tighter fit for the next group of that size, so as
    many as fit are allocated at once.
    """
    shards_by_space = _Treap()
    allocations = []
    num_shards = 0
    for size, count in histogram:
        while count:
            free_space, shard = shards_by_space.pop_at_least((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            num_allocated = min(count, free_space // size)
            allocations.append((size, num_allocated, shard))
            shards_by_space.add((free_space - num_allocated * size, shard))
            count -= num_allocated
    return allocations


def pack_balanced_shards(histogram: Histogram, shards: int) -> list[Allocation]:
    """Pack a descending histogram into balanced shards by searching for the minimum capacity."""
    total = sum(size * count for size, count in histogram)
    dedicated, remaining = [], []
    for size, count in histogram:
        # Isolate groups of at least the mean shard size, or they would set every shard's capacity.
        while count and shards > 1 and size * shards >= total:
            shards, total, count = shards - 1, total - size, count - 1
            dedicated.append((size, 1, len(dedicated)))
        remaining.append((size, count))

    lower_bound, step = (total - 1) // shards, 1
    while not _fits_in_shards(remaining, lower_bound + step, shards):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not _fits_in_shards(remaining, lower_bound + step, shards):
            lower_bound += step
    allocations = _rebalance_shards(
        best_fit_decreasing(remaining, lower_bound + 1), shards
    )
    return dedicated + [
        (size, count, shard + len(dedicated)) for size, count, shard in allocations
    ]


def _rebalance_shards(allocations: list[Allocation], shards: int) -> list[Allocation]:
    """Move groups from the fullest shard to the emptiest while that reduces their imbalance.

    Best fit leaves all free space in the last shards. A shard with no movable group is not
    revisited, since the minimum load never decreases.
    """
    size_counts = [Counter() for _ in range(shards)]
    for size, count, shard in allocations:
        size_counts[shard][size] += count
    loads = sorted(
        (sum(size * counts[size] for size in counts), shard)
        for shard, counts in enumerate(size_counts)
    )

    while len(loads) > 1:
        (max_load, source), (min_load, target) = loads.pop(), loads[0]
        movable = [size for size in +size_counts[source] if size < max_load - min_load]
        if movable:
            size = min(
                movable,
                key=lambda candidate: abs(2 * candidate - (max_load - min_load)),
            )
            count = min(
                size_counts[source][size], max((max_load - min_load) // (2 * size), 1)
            )
            size_counts[source][size] -= count
            size_counts[target][size] += count
            del loads[0]
            bisect.insort(loads, (max_load - size * count, source))
            bisect.insort(loads, (min_load + size * count, target))
    return [
        (size, counts[size], shard)
        for shard, counts in enumerate(size_counts)
        for size in +counts
    ]


def _fits_in_shards(histogram: Histogram, capacity: int, shards: int) -> bool:
    return all(
        shard < shards for _, _, shard in best_fit_decreasing(histogram, capacity)
    )


def _round_up_size(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - _SIZE_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(2, excess_bits).cast("long"))


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _Treap:
    """A binary search tree balanced by random priorities, used to order shards by free space."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, key: tuple[int, int]) -> None:
        """Insert a key."""
        left, right = _split_treap(self._root, key)
        self._root = _merge_treaps(
            _merge_treaps(left, _Node(key, self._random.random())), right
        )

    def pop_at_least(self, key: tuple[int, int]) -> tuple[int, int] | None:
        """Remove and return the smallest key >= ``key``, or return None if there is none."""
        left, right = _split_treap(self._root, key)
        min_key, right = _pop_min(right) if right else (None, None)
        self._root = _merge_treaps(left, right)
        return min_key


def _split_treap(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


def _pop_min(node: _Node) -> tuple[tuple[int, int], _Node | None]:
    if node.left is None:
        return node.key, node.right
    min_key, node.left = _pop_min(node.left)
    return min_key, node
