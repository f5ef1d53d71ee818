"""Recall estimation for vector search, at a cost linear in the table size.

A fixed-size sample of points is compared with all other points. In a sparse similarity graph, that
sample may have no edges, so *probes* are also injected: synthetic points just above the similarity
threshold with a real point. They are searched like any other point, and since their edges are the
hardest to find, probe recall is a lower bound on overall recall.
"""

import math
from collections.abc import Iterator
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.tiles import BLOCK_SIZE
from stallwise.llm.vectors import split_by_vector_length, normalise_vectors

# Angle between a probe and its source, as a fraction of the threshold angle.
_PROBE_ANGLE_FRACTION = 0.995


class RecallConfig(NamedTuple):
    """Sample sizes and minimum recall for validating a search."""

    # Points compared by brute force, sampled separately from crowded and non-crowded points.
    sample: int = 2000
    min_recall: float = 0.98
    # With 500 probes, a measured recall of 93% is more than two standard errors above 90%.
    probes: int = 500
    min_probe_recall: float = 0.93


class LowRecallError(RuntimeError):
    """Raised when recall is still too low after the final search attempt."""


def generate_probes(points: DataFrame, threshold: float, count: int) -> DataFrame:
    """Generate up to ``count`` probes, each just above the threshold with its ``source`` point."""
    angle = _PROBE_ANGLE_FRACTION * math.acos(threshold)

    def rotate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([count, 1])
        for batch in split_by_vector_length(batches):
            vectors = normalise_vectors(batch["vector"])
            orthogonal = rng.normal(size=vectors.shape)
            orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
            orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
            rotated = (math.cos(angle) * vectors + math.sin(angle) * orthogonal).astype(
                np.float32
            )
            probes = pa.record_batch({"source": batch["node"], "vector": list(rotated)})
            # With a threshold close to 1, rounding can push a probe's similarity below it.
            cosines = (normalise_vectors(probes["vector"]) * vectors).sum(axis=1)
            yield probes.filter(cosines > threshold + 1e-12)

    return (
        _sample_points(points.filter(F.size("vector") > 1), count, seed=-1)
        .mapInArrow(rotate_vectors, "source long, vector array<float>")
        .withColumn("node", F.xxhash64("source"))
        .join(points, "node", "left_anti")
    )


def probe_recall(
    probes: DataFrame, graph: DataFrame, results: DataFrame, max_links: int
) -> float:
    """Return the fraction of probes matched to their source, or 1 if no probe is eligible.

    Saturated points have no neighbour lists, so a probe is excluded if it or its source is
    saturated.
    """
    sources = results.filter("not crowded").select(F.col("node").alias("source"))
    tested_probes = sources.join(F.broadcast(probes.select("node", "source")), "source")
    found_source = F.bool_or(F.col("other") == F.col("source"))
    outcomes = (
        graph.join(F.broadcast(tested_probes), "node")
        .groupBy("node")
        .agg(
            found_source.alias("has_met"), (F.max("links") >= max_links).alias("rests")
        )
    )
    num_matched, num_saturated = outcomes.selectExpr(
        "count_if(has_met and not rests)", "count_if(rests)"
    ).first()
    num_eligible = tested_probes.count() - num_saturated
    return num_matched / num_eligible if num_eligible else 1.0


def estimate_recall(
    results: DataFrame, points: DataFrame, threshold: float, size: int, seed: int
) -> float:
    """Return the mean recall of sampled points, or 1 if none has a true neighbour.

    Crowded points would mask pairs missed elsewhere, so ``size`` crowded and ``size`` non-crowded
    points are sampled separately, and the lower of the two means is returned.
    """
    crowded, uncrowded = (
        _sample_points(results.filter(condition), size, seed)
        for condition in ("crowded", "not crowded")
    )
    sampled_results = crowded.union(uncrowded).select("node", "crowded", "partners")
    sample = points.join(F.broadcast(sampled_results), "node").toArrow()
    expected = dict(_true_partners(sample, points, threshold).collect())
    recalls = {True: [], False: []}
    for point in sample.drop_columns("vector").to_pylist():
        if point["node"] in expected:
            recalls[point["crowded"]].append(
                point["partners"] / expected[point["node"]]
            )
    return min(fmean(group_recalls or [1.0]) for group_recalls in recalls.values())


def _sample_points(points: DataFrame, size: int, seed: int) -> DataFrame:
    return points.orderBy(F.xxhash64("node", F.lit(seed))).limit(size)


def _true_partners(sample: pa.Table, points: DataFrame, threshold: float) -> DataFrame:
    """Sum each sampled point's neighbour weights by brute force, omitting points with none."""
    sample_broadcast = points.sparkSession.sparkContext.broadcast(
        {
            len(batch["vector"][0]): (
                batch["node"].to_numpy(),
                normalise_vectors(batch["vector"]),
            )
            for batch in split_by_vector_length(sample.combine_chunks().to_batches())
        }
    )

    def sum_neighbour_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + BLOCK_SIZE]
            for batch in split_by_vector_length(batches)
            if len(batch["vector"][0]) in sample_broadcast.value
            for start in range(0, len(batch), BLOCK_SIZE)
        )
        for block in blocks:
            vectors = normalise_vectors(block["vector"])
            nodes, queries = sample_broadcast.value[vectors.shape[1]]
            block_nodes = block["node"].to_numpy()
            weights = block["weight"].to_numpy()
            for start in range(0, len(nodes), BLOCK_SIZE):
                rows = slice(start, start + BLOCK_SIZE)
                is_neighbour = (queries[rows] @ vectors.T >= threshold) & (
                    nodes[rows, None] != block_nodes
                )
                totals = is_neighbour @ weights
                yield pa.record_batch(
                    {"node": nodes[rows][totals > 0], "due": totals[totals > 0]}
                )

    return (
        points.mapInArrow(sum_neighbour_weights, "node long, due long")
        .groupBy("node")
        .sum("due")
    )
