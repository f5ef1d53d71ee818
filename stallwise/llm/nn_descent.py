"""Nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each iteration compares the neighbours
of every point with each other (a *local join*), and each point keeps its most similar candidates.

*Points* have a ``node`` ID, a ``vector`` and a ``real`` flag, which is false for synthetic points
injected for an audit. The *graph* has one row per (``node``, ``other``) pair, with

* ``cosine``: the similarity, or null if the two are only known to be connected through real points;
* ``fresh``: whether the pair was first found in the latest iteration;
* ``listed``: whether ``other`` is in the node's neighbour list;
* ``links``: the node's number of links, i.e. pairs at or above the similarity threshold.

A point is *saturated* once it has at least ``max_neighbours`` links. If a single local join
saturates a point, it emits a self-pair as a marker instead of listing that point's links.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallwise.llm.batches import find_key_runs, align_batches_to_groups
from stallwise.llm.components import find_spanning_stars
from stallwise.llm.expressions import uniform
from stallwise.llm.vectors import split_by_vector_length, normalise_vectors
from stallwise.operators.ranking import top_rows_per_group

CODE_BITS = 62

_PAIR_SCHEMA = "node long, other long, cosine double"
_LEAF_SIZE = 256
# Sentinel lower than any valid cosine similarity.
_NO_MIN_COSINE = -2.0


class SearchConfig(NamedTuple):
    """Similarity threshold and tuning parameters for the neighbour search."""

    threshold: float = 0.95
    # Initial capacity of a neighbour list. It doubles whenever links fill the list.
    neighbours: int = 8
    max_neighbours: int = 64
    # Number of random projection trees used to initialise the neighbour lists.
    trees: int = 8


def with_lsh_codes(points_df: DataFrame, trees: int, seed: int) -> DataFrame:
    """Add a ``codes`` column with one random-hyperplane LSH code of ``vector`` per tree."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(batches):
            unit_vectors = normalise_vectors(batch["vector"])
            shape = unit_vectors.shape[1], trees * CODE_BITS
            sign_bits = (
                unit_vectors @ np.random.default_rng(seed).normal(size=shape) > 0
            )
            codes = sign_bits.reshape(-1, CODE_BITS) @ (1 << np.arange(CODE_BITS))
            offsets = np.arange(0, len(codes) + 1, trees)
            yield batch.append_column("codes", pa.ListArray.from_arrays(offsets, codes))

    output_schema = points_df.withColumn(
        "codes", F.lit(None).cast("array<long>")
    ).schema
    return points_df.mapInArrow(add_codes, output_schema)


def generate_initial_pairs(
    points_df: DataFrame, config: SearchConfig, seed: int
) -> DataFrame:
    """Generate initial candidate pairs from points that are close when sorted by LSH code.

    Sorted points are split into fixed-size leaves, so a dense cluster just produces more leaves.
    """

    def search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(batches):
            leaves = (
                slice(start, min(start + _LEAF_SIZE, tree_slice.stop))
                for tree_slice in find_key_runs(batch["tree"].to_numpy())
                for start in range(tree_slice.start, tree_slice.stop, _LEAF_SIZE)
            )
            yield _local_join_batch(batch, leaves, config)

    sort_keys = [F.size("vector"), "tree", "code", "node"]
    return (
        with_lsh_codes(points_df, config.trees, seed)
        .select(*points_df.columns, F.posexplode("codes").alias("tree", "code"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({"floor": F.lit(_NO_MIN_COSINE), "fresh": F.lit(True)})
        .mapInArrow(search_leaves, _PAIR_SCHEMA)
    )


def neighbours_of_neighbours(
    graph_df: DataFrame, points_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Generate candidate pairs that share a neighbour and would improve a neighbour list.

    Each pivot is grouped with its neighbours and a sample of its reverse neighbours, preferring
    new ones. This shuffles only the vectors, not the far more numerous pairs. The neighbour lists
    of saturated points are skipped.
    """
    neighbours_df = graph_df.filter(
        F.col("listed") & (F.col("links") < config.max_neighbours)
    )
    prioritised_df = neighbours_df.withColumn(
        "draw", F.col("fresh").cast("int") + uniform("node", "other")
    )
    reverse_neighbours_df = top_rows_per_group(
        prioritised_df, "other", "draw", "node", 2 * config.neighbours
    )
    is_full = F.count("*") >= config.neighbours
    min_cosines_df = neighbours_df.groupBy("node").agg(
        F.when(is_full, F.min("cosine")).otherwise(_NO_MIN_COSINE).alias("floor")
    )
    pivot_groups_df = (
        neighbours_df.select("node", "other", "fresh")
        .union(reverse_neighbours_df.select("other", "node", "fresh"))
        .union(
            min_cosines_df.select("node", F.col("node").alias("other"), F.lit(False))
        )
        .toDF("pivot", "node", "fresh")
    )

    def search_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(align_batches_to_groups(batches, "pivot")):
            yield _local_join_batch(
                batch, find_key_runs(batch["pivot"].to_numpy()), config
            )

    return (
        pivot_groups_df.join(points_df, "node")
        .join(min_cosines_df, "node", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(config.threshold)))
        .repartition("pivot")
        .sortWithinPartitions("pivot", "node")
        .mapInArrow(search_pivots, _PAIR_SCHEMA)
    )


def improved(
    graph_df: DataFrame | None, pairs_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Merge candidate pairs into the neighbour lists, retaining links even beyond list capacity."""
    pairs_df = pairs_df.withColumn("fresh", F.lit(True))
    if graph_df is not None:
        pairs_df = pairs_df.union(
            graph_df.select("node", "other", "cosine", F.lit(False))
        )

    rank_window = Window.partitionBy("node").orderBy(
        F.desc_nulls_last("cosine"), "other"
    )
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_link = F.col("cosine") >= config.threshold
    is_saturation_marker = F.col("node") == F.col("other")
    link_weight = (
        F.when(is_saturation_marker, config.max_neighbours)
        .when(is_link, 1)
        .otherwise(0)
    )
    doublings = F.greatest(
        F.ceil(F.log2((F.col("links") + 1) / config.neighbours)), F.lit(0)
    )
    capacity = F.least(
        F.pow(2, doublings) * config.neighbours, F.lit(config.max_neighbours)
    )
    return (
        pairs_df.repartition("node")
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
        .withColumn("links", F.sum(link_weight).over(node_window))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "listed", F.col("cosine").isNotNull() & (F.col("place") <= capacity)
        )
        .filter(F.col("listed") | F.col("cosine").isNull() | is_link)
        .drop("place")
    )


def _local_join_batch(
    batch: pa.RecordBatch, groups: Iterable[slice], config: SearchConfig
) -> pa.RecordBatch:
    """Run a local join on each group in a batch. Each group is a contiguous slice of rows."""
    column_names = "node", "floor", "fresh", "real"
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
    columns.append(normalise_vectors(batch["vector"]))
    candidates = [
        pairs
        for group in groups
        for pairs in _select_best_neighbours(*(col[group] for col in columns), config)
    ]
    nodes, others, cosines = map(np.concatenate, zip(*candidates))
    cosines = pa.array(cosines, mask=np.isnan(cosines))
    return pa.record_batch({"node": nodes, "other": others, "cosine": cosines})


def _select_best_neighbours(
    nodes: np.ndarray,
    min_cosines: np.ndarray,
    fresh: np.ndarray,
    is_real: np.ndarray,
    unit_vectors: np.ndarray,
    config: SearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the links and next most similar candidates of each unsaturated node in a group."""
    cosines = unit_vectors @ unit_vectors.T
    cosines[(nodes[:, None] == nodes) | ~(fresh[:, None] | fresh)] = -np.inf
    is_link = cosines >= config.threshold
    link_counts = is_link.sum(axis=1, keepdims=True)
    has_capacity = link_counts < config.max_neighbours

    nearest = np.argsort(-cosines, axis=1)[:, : config.max_neighbours]
    ranks = np.arange(nearest.shape[1])
    improvement_counts = (cosines > min_cosines[:, None]).sum(axis=1, keepdims=True)
    candidate_limits = np.clip(
        improvement_counts, link_counts, link_counts + config.neighbours
    )
    node_idx, rank_idx = np.nonzero((ranks < candidate_limits) & has_capacity)
    neighbour_idx = nearest[node_idx, rank_idx]
    yield nodes[node_idx], nodes[neighbour_idx], cosines[node_idx, neighbour_idx]

    if not has_capacity.all():
        saturated_nodes = nodes[~has_capacity.ravel()]
        yield saturated_nodes, saturated_nodes, np.full(len(saturated_nodes), np.nan)
        # Preserve connectivity: an unlisted link may be the only edge between two clusters.
        endpoints = np.nonzero(np.triu(is_link & is_real[:, None] & is_real))
        connected_nodes, roots = find_spanning_stars(
            *(nodes[indices] for indices in endpoints)
        )
        yield connected_nodes, roots, np.full(len(roots), np.nan)
