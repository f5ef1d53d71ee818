"""Prefix trie over conversations: finds shared prefixes and measures how much text reuse saves.

A conversation is a *path* of turn digests. Sorting by path makes the members of every node
contiguous. The sorted paths are range-partitioned into shards with equal turn counts, and the first
path of a shard is its *splitter*. Only a node on a splitter can span multiple shards, so the
*splitter trie* holds everything a shard needs to know about the others.

Each shard computes all other nodes locally. For splitter trie nodes it emits partial aggregates,
which are merged in a reduce step. This handles skew: a very common first turn or conversation
becomes just a few splitter trie nodes spanning many shards.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import sanitised_text
from stallwise.llm.tables import broadcast_if_small, stored, temporary_tables
from stallwise.operators.ranking import running_total
from stallwise.session import get_shuffle_partitions

# One path step: 128 bits of the turn's SHA-256, and its text length in code points.
_STEP_DTYPE = np.dtype([("digest", "V16"), ("length", ">u4")])
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS)
# A splitter trie node is keyed by its depth and the first splitter that passes through it.
_PARTIAL_NODE_SCHEMA = ", ".join(
    f"{name} long" for name in (*_NODE_COLUMNS, "splitter", "parent_splitter")
)


class _SplitterTrie(NamedTuple):
    """Path-compressed trie of the splitters, stored as three integers per shard."""

    shards: np.ndarray
    # Common prefix length of each splitter and the previous splitter.
    forks: np.ndarray
    # Common prefix length of each splitter and the last path of the previous shard.
    overlaps: np.ndarray

    def crossing(self, splitter: int) -> np.ndarray:
        """Return the splitter keys of the nodes that span a shard boundary, from the root down."""
        if splitter == len(self.shards):
            return np.empty(0, np.int64)
        prefix_lengths = np.minimum.accumulate(self.forks[splitter::-1])[::-1]
        return prefix_lengths.searchsorted(np.arange(self.overlaps[splitter] + 1)) - 1


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Aggregate each ``conv_id`` into a ``path``: an array with one 20-byte step per turn.

    Steps are equal if their ``role`` and full ``text`` match; null is treated as empty. Turns are
    ordered by ``turn``, nulls first, then by role and text. Duplicate rows count as separate turns.
    Rows with a null ``conv_id`` are dropped, other columns are ignored, and empty input returns no
    rows. Text is only shuffled for turns that tie on turn number.
    """
    role = F.coalesce("role", F.lit(""))
    text = sanitised_text()
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    step = F.unhex(
        F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    )

    # Wrap the join key in a struct so that the join is null-safe on turn.
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        "role",
        "text",
    )
    ties = stored(turns.groupBy("place").count().filter("count > 1"))
    tie_break = F.when(F.col("count") > 1, F.struct(role, text))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place.turn", tie_break, step.alias("step")))
    )
    return (
        turns.join(broadcast_if_small(ties), "place", "left")
        .groupBy("place.conv_id")
        .agg(sorted_turns["step"].alias("path"))
    )


def build_prefix_trie(paths: DataFrame, turns_per_shard: int = 500_000) -> DataFrame:
    """Return one node per distinct prefix from :func:`build_conversation_paths`, including the root.

    A node is keyed by ``depth`` and ``conv_id``, the minimum id among its ``n_convs`` members.
    It also has ``parent_conv_id``, null at the root, and ``n_children``. ``n_leaves`` and
    ``saved_tokens`` cover its subtree, including the node itself; the latter is the number of code
    points saved by processing each node's text only once. ``ends_sha256`` is the hash of the ids of
    the conversations that end at the node, sorted ascending and comma-separated.

    A conversation with an empty path ends at the root; empty input returns no rows, not even the
    root. ``turns_per_shard`` bounds memory use per task and does not affect the result.
    """
    if turns_per_shard < 1:
        raise ValueError("turns_per_shard must be positive")
    spark = paths.sparkSession
    with temporary_tables(spark) as store:
        sharded = store(
            _range_partition_paths(
                store(paths.select("conv_id", "path")), turns_per_shard
            )
        )
        splitter_trie = spark.sparkContext.broadcast(
            _build_splitter_trie(store(_get_shard_bounds(sharded)))
        )

        def build_nodes(shard: pa.Table) -> pa.Table:
            return _build_shard_nodes(shard.sort_by("place"), splitter_trie.value)

        shard_nodes = store(
            sharded.groupBy("shard").applyInArrow(
                build_nodes, f"{_PARTIAL_NODE_SCHEMA}, ends array<long>"
            )
        ).withColumn("ends", F.array_join(F.col("ends").cast("array<string>"), ","))
        local_nodes = shard_nodes.filter("splitter is null").withColumn(
            "ends_sha256", F.sha2("ends", 256)
        )
        merged_nodes = store(
            _merge_partial_nodes(shard_nodes.filter("splitter is not null"))
        )

        parents = merged_nodes.select(
            F.col("splitter").alias("parent_splitter"),
            (F.col("depth") + 1).alias("depth"),
            F.col("conv_id").alias("smallest"),
        )
        return stored(
            local_nodes.unionByName(merged_nodes, allowMissingColumns=True)
            .join(broadcast_if_small(parents), ["parent_splitter", "depth"], "left")
            .withColumn("parent_conv_id", F.coalesce("smallest", "parent_conv_id"))
            .select(*_NODE_COLUMNS, "ends_sha256")
        )


def _range_partition_paths(paths: DataFrame, turns_per_shard: int) -> DataFrame:
    """Add each path's offset in sort order (``place``), its ``shard``, and the next path's shard.

    Identical paths are ordered by id, so they can be split across shards like any other range.
    """
    node_count = F.size("path").cast("long") + 1
    nodes_per_partition = (
        paths.agg(F.sum(node_count)).first()[0] or 1
    ) / get_shuffle_partitions(paths.sparkSession)
    shard_size = min(turns_per_shard, math.ceil(nodes_per_partition))
    return (
        running_total(paths, node_count, ["path", "conv_id"])
        .withColumn("place", F.col("running_total") - node_count)
        .withColumn("shard", F.expr(f"place div {shard_size}"))
        .withColumn("next_shard", F.expr(f"running_total div {shard_size}"))
        .drop("running_total", "group_total")
    )


def _get_shard_bounds(sharded: DataFrame) -> DataFrame:
    return sharded.groupBy("shard").agg(
        F.min_by("path", "place").alias("first"),
        F.max_by("path", "place").alias("last"),
        F.max("next_shard").alias("next_shard"),
    )


def _build_splitter_trie(bounds: DataFrame) -> _SplitterTrie:
    """Compare each splitter with the previous shard's bounds, collecting only the prefix lengths."""

    def common_prefix_length(other_column: str) -> Column:
        is_equal = F.zip_with(
            "first", other_column, lambda left, right: left.eqNullSafe(right)
        )
        return (
            F.zeroifnull(F.array_position(F.array_append(is_equal, False), False)) - 1
        )

    prev_bounds = bounds.filter("next_shard > shard").select(
        "next_shard", "first", "last"
    )
    depths = (
        bounds.join(
            prev_bounds.toDF("shard", "first_before", "last_before"), "shard", "left"
        )
        .select(
            "shard",
            common_prefix_length("first_before"),
            common_prefix_length("last_before"),
        )
        .toArrow()
        .sort_by("shard")
    )
    return _SplitterTrie(*(column.to_numpy() for column in depths.columns))


def _build_shard_nodes(shard: pa.Table, splitter_trie: _SplitterTrie) -> pa.Table:
    """Build the nodes of one sorted shard, with partial aggregates for nodes that span shards.

    Contributions that must be counted once per node, such as to its parent's child count, come
    from the last shard that contains the node.
    """
    conv_ids = shard["conv_id"].to_numpy()
    paths = shard["path"].combine_chunks()
    # A cell is a (conversation, depth) pair. Cells are stored in conversation order.
    sizes = paths.value_lengths().to_numpy().astype(np.int64) + 1
    path_ends = np.cumsum(sizes)
    cell_rows = np.repeat(np.arange(len(conv_ids)), sizes)
    depths = np.arange(path_ends[-1]) - (path_ends - sizes)[cell_rows]
    steps = np.zeros(path_ends[-1], _STEP_DTYPE)
    steps[depths > 0] = np.frombuffer(
        b"".join(paths.flatten().to_numpy(False)), _STEP_DTYPE
    )

    # A stable sort by depth makes the cells of each node contiguous.
    depth_order = np.argsort(depths, kind="stable")
    is_start = _is_node_start(steps, depths, cell_rows, sizes)[depth_order]
    cell_nodes = np.empty_like(depths)
    cell_nodes[depth_order] = np.cumsum(is_start) - 1
    first_cells = depth_order[is_start]
    conv_counts = np.bincount(cell_nodes)
    min_conv_ids = np.minimum.reduceat(
        conv_ids[cell_rows[depth_order]], np.flatnonzero(is_start)
    )
    is_root = depths[first_cells] == 0
    parents = cell_nodes[first_cells - 1]

    shard_index = splitter_trie.shards.searchsorted(shard["shard"][0].as_py())
    incoming = splitter_trie.crossing(shard_index)
    outgoing = splitter_trie.crossing(shard_index + 1)
    outgoing_nodes = cell_nodes[-sizes[-1] :][: len(outgoing)]
    splitters = np.full(len(first_cells), -1)
    is_last_shard = np.ones(len(first_cells), bool)
    splitters[cell_nodes[: len(incoming)]], splitters[outgoing_nodes] = (
        incoming,
        outgoing,
    )
    is_last_shard[outgoing_nodes] = False

    def count_per_node(node_ids: np.ndarray) -> np.ndarray:
        return np.bincount(node_ids, minlength=len(first_cells))

    def subtree_sums(node_values: np.ndarray) -> np.ndarray:
        # All nodes of a subtree start between its first cell and the end of its last conversation.
        sums = np.zeros(len(steps) + 1, np.int64)
        sums[first_cells + 1] = node_values
        sums = np.cumsum(sums)
        return (
            sums[path_ends[cell_rows[first_cells] + conv_counts - 1]]
            - sums[first_cells]
        )

    terminal_nodes = cell_nodes[path_ends - 1]
    parent_splitters = splitters[parents]
    terminal_offsets = np.append(0, np.cumsum(count_per_node(terminal_nodes)))
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depths[first_cells],
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_root),
            "n_convs": conv_counts,
            "n_children": count_per_node(parents[is_last_shard & ~is_root]),
            "n_leaves": subtree_sums(
                is_last_shard & (count_per_node(parents[~is_root]) == 0)
            ),
            "saved_tokens": subtree_sums(
                (conv_counts - is_last_shard) * steps["length"][first_cells]
            ),
            "splitter": pa.array(splitters, mask=splitters < 0),
            "parent_splitter": pa.array(
                parent_splitters, mask=is_root | (parent_splitters < 0)
            ),
            "ends": pa.ListArray.from_arrays(
                terminal_offsets, conv_ids[np.argsort(terminal_nodes, kind="stable")]
            ),
        }
    )


def _is_node_start(
    steps: np.ndarray, depths: np.ndarray, cell_rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return whether each cell's prefix differs from that of the previous conversation."""
    cells = np.arange(len(steps))
    prev_sizes = np.append(0, sizes)[cell_rows]
    differs = (depths >= prev_sizes) | (steps != steps[cells - prev_sizes])
    return np.maximum.accumulate(np.where(differs, cell_rows, 0)) == cell_rows


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each splitter trie node.

    Partial SHA-256 digests cannot be merged, so the ids that end at a node are hashed
    incrementally, one shard at a time.
    """
    node_key = ["splitter", "depth"]
    sums = partial_nodes.groupBy(*node_key, "parent_splitter").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    digests = (
        partial_nodes.filter(F.col("ends") != "")
        .select(*node_key, "ends")
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, F.substring_index("ends", ",", 1).cast("long"))
        .mapInArrow(_hash_terminal_ids, "splitter long, depth long, ends_sha256 string")
    )
    return sums.join(digests, node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _hash_terminal_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = (partial for batch in batches for partial in batch.to_pylist())
    for (splitter, depth), group in groupby(
        partials, lambda row: (row["splitter"], row["depth"])
    ):
        digest = hashlib.sha256(next(group)["ends"].encode())
        for partial in group:
            digest.update(f",{partial['ends']}".encode())
        yield pa.record_batch(
            {
                "splitter": [splitter],
                "depth": [depth],
                "ends_sha256": [digest.hexdigest()],
            }
        )
