"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.tables import Store, stored

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, store: Store = stored, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, its smallest reachable id.

    The smallest node of each component is omitted. Each task contracts its partition of the edges
    to stars. Pointer jumping, repartitioning by node and contraction then repeat until the stars
    are disjoint. The first round partitions by edge rather than by node and leaves each node with
    at most one edge per task, so high-degree nodes do not cause skew.
    """
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    edges = edges.toDF("node", "component")
    partition_key = F.hash("node", "component")
    while True:
        partitioned = edges.repartitionById(
            num_partitions, F.pmod(partition_key, num_partitions)
        )
        stars = store(
            partitioned.mapInArrow(_contract_to_stars, "node long, component long")
        )
        if num_partitions == 1 or _are_stars_disjoint(stars):
            return stars
        parents = store(
            stars.groupBy("node").min("component").toDF("component", "beyond")
        )
        grandparent = F.coalesce("beyond", "component").alias("component")
        edges = stars.join(parents, "component", "left").select("node", grandparent)
        partition_key = F.hash("node")


def find_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of in-memory edges and their roots (smallest reachable nodes)."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    roots = nodes[parent]
    return nodes[roots != nodes], roots[roots != nodes]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(find_spanning_stars(*endpoints)), ["node", "component"]
        )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node is a leaf of two stars, or a leaf of one and the centre of another."""
    roles = stars.unpivot([], ["node", "component"], "role", "id")
    is_leaf = F.col("role") == "node"
    star_count = F.count_if(is_leaf) + F.max(~is_leaf).cast("int")
    return (
        roles.groupBy("id").agg(star_count.alias("stars")).filter("stars > 1").isEmpty()
    )
