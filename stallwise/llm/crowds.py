"""Link counting for points that have more links than a neighbour list can hold.

Only these *saturated* points are handled here, regardless of the size of their component. They are
partitioned into small *balls*, each consisting of a leader and points linked to it.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are
linked. Links within this *core* of a ball are therefore counted without pairwise comparisons. Only
the remaining members, the *fringe*, are compared with the other members. Comparisons run block by
block, and tasks emit only counts.

By the same inequality, a point outside a ball can only link to a member if its angle to the
centroid is at most the ball's radius plus the threshold angle. Each such *external candidate* is
compared with all members.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.nn_descent import CODE_BITS, SearchConfig, with_lsh_codes
from stallwise.llm.tables import Store
from stallwise.llm.tiles import BLOCK_SIZE, TILE_COLUMNS, assign_tiles
from stallwise.llm.vectors import split_by_vector_length, normalise_vectors
from stallwise.operators.ranking import top_rows_per_group
from stallwise.operators.relational import union_all

# Number of leader candidates per cluster that are replicated to all of its blocks.
_SHARED_LEADER_CANDIDATES = 256
# Angular margin, so rounding errors cannot add a vector to the core or drop an external candidate.
_MARGIN = 1e-6
_POINT_COLUMNS = ["node", "weight", "vector"]


def search_dense_clusters(
    points: DataFrame,
    saturated: DataFrame,
    graph: DataFrame,
    config: SearchConfig,
    store: Store,
) -> DataFrame:
    """Apply :func:`count_partners` to the ``saturated`` nodes, clustered by their ``crowd`` column.

    External candidates that turn out to be saturated are processed in the next iteration, against
    the remaining points only, so each link is counted once.
    """
    counts = []
    while not saturated.isEmpty():
        labelled = store(points.join(saturated, "node", "left"))
        points = labelled.filter("crowd is null").drop("crowd")
        members = store(
            build_ball_cover(
                labelled.filter("crowd is not null"), config.threshold, store
            )
        )
        counts.append(store(count_partners(members, points, graph, config, store)))
        totals = (
            union_all(counts)
            .groupBy("node")
            .agg(
                F.min("ball").alias("crowd"),
                F.bool_or("crowded").alias("crowded"),
                F.sum("partners").alias("partners"),
            )
        )
        is_newly_saturated = ~F.col("crowded") & (
            F.col("partners") >= config.max_neighbours
        )
        saturated = store(totals.filter(is_newly_saturated).select("node", "crowd"))
    return union_all(counts)


def build_ball_cover(
    points: DataFrame, threshold: float, store: Store, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each point a ``ball``: its own id, or that of a linked leader in the same ``crowd``.

    The blocks of a cluster are processed in parallel. Every block tries the same candidates first,
    in descending order of degree, so a tight cluster of any size becomes a single ball.
    """

    def cover_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("rank_no", "ascending"), ("node", "ascending")])
        nodes = block["node"].to_numpy()
        unit_vectors = normalise_vectors(block["vector"])
        adjacency = (unit_vectors @ unit_vectors.T >= threshold) | (
            nodes[:, None] == nodes
        )
        num_shared = len(block) - block["rank_no"].null_count
        degree_order = np.argsort(
            -adjacency[:num_shared, :num_shared].sum(axis=1), kind="stable"
        )
        leaders = np.full(len(block), -1)
        for candidate in [*degree_order, *range(num_shared, len(block))]:
            if leaders[candidate] < 0:
                leaders[adjacency[candidate] & (leaders < 0)] = candidate
        return block.select(_POINT_COLUMNS).append_column("ball", [nodes[leaders]])[
            num_shared:
        ]

    num_blocks = F.ceil(F.count("*") / block_size).alias("right_blocks")
    with_block_counts = points.join(
        store(points.groupBy("crowd").agg(num_blocks)), "crowd"
    )
    with_block_counts = with_block_counts.withColumns(
        {"left_blocks": F.lit(1), "draw": F.hash("node")}
    )
    candidates = top_rows_per_group(
        with_block_counts, "crowd", "draw", "node", _SHARED_LEADER_CANDIDATES
    )
    return (
        union_all(assign_tiles(candidates, with_block_counts), allow_missing=True)
        .groupBy("crowd", *TILE_COLUMNS)
        .applyInArrow(
            cover_block,
            points.select(*_POINT_COLUMNS, F.col("node").alias("ball")).schema,
        )
    )


def count_partners(
    members: DataFrame,
    non_members: DataFrame,
    graph: DataFrame,
    config: SearchConfig,
    store: Store,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Sum the ``weight`` of each ``node``'s neighbours, over links with an endpoint in ``members``.

    The other endpoint may be in the same ``ball``, in another ball, or in ``non_members``. A node's
    sum may be split across several rows of ``partners``. Each row has a ``ball`` that the node is
    connected to and a ``crowded`` flag, which is true for members and false for external candidates.
    """
    threshold_angle = math.acos(config.threshold)
    centroids = store(_compute_centroids(members))
    members = store(_with_centroid_angles(members, centroids))
    search_radius = (F.max("angle") + threshold_angle + _MARGIN).alias("reach")
    ball_stats = members.groupBy("ball").agg(search_radius, F.count("*").alias("size"))
    balls = store(ball_stats.join(centroids, "ball"))

    core_flag = (F.col("angle") <= threshold_angle / 2 - _MARGIN).alias("core")
    external_candidates = _find_cross_ball_candidates(
        members, non_members, balls, graph, config, store, block_size
    )
    ball_points = store(
        members.select(
            *_POINT_COLUMNS, "ball", core_flag, F.lit(True).alias("crowded")
        ).union(
            external_candidates.select(
                *_POINT_COLUMNS, "ball", F.lit(False), F.lit(False)
            )
        )
    )

    is_core = F.col("core")
    is_external = ~F.col("crowded")
    block_stats = store(
        ball_points.groupBy("ball").agg(
            F.sum(F.when(is_core, F.col("weight"))).alias("core_weight"),
            F.ceil(F.count_if(is_core) / block_size).alias("core_blocks"),
            F.ceil(F.count_if(~is_core & ~is_external) / block_size).alias(
                "fringe_blocks"
            ),
            F.ceil(F.count_if(is_external) / block_size).alias("visitor_blocks"),
        )
    )
    ball_points = ball_points.join(block_stats, "ball")

    def compare_blocks(tile: pa.Table) -> pa.Table:
        nodes, weights, blocks = (
            tile[name].to_numpy() for name in ("node", "weight", "block")
        )
        unit_vectors = normalise_vectors(tile["vector"])
        low_mask, high_mask = (
            blocks == tile[side][0].as_py() for side in ("low", "high")
        )
        is_similar = (
            unit_vectors[low_mask] @ unit_vectors[high_mask].T >= config.threshold
        )
        adjacency = is_similar & (nodes[low_mask, None] != nodes[high_mask])
        weight_sums = np.zeros(len(nodes), np.int64)
        weight_sums[low_mask], weight_sums[high_mask] = (
            adjacency @ weights[high_mask],
            weights[low_mask] @ adjacency,
        )
        return tile.select(["node", "ball", "crowded"]).append_column(
            "partners", [weight_sums]
        )

    # Blocks are numbered in the order core, fringe, external. Fringe blocks are compared with every
    # block, while core and external blocks skip blocks of their own type.
    first_fringe_block = F.col("core_blocks")
    node_hash = F.hash("node")
    first_external_block = first_fringe_block + F.col("fringe_blocks")
    block_id = (
        F.when(is_core, F.pmod(node_hash, "core_blocks"))
        .when(is_external, first_external_block + F.pmod(node_hash, "visitor_blocks"))
        .otherwise(first_fringe_block + F.pmod(node_hash, "fringe_blocks"))
    )
    start = F.when(is_core, first_fringe_block).otherwise(0)
    stop = first_external_block + F.when(is_external, 0).otherwise(
        F.col("visitor_blocks")
    )
    pairwise_counts = (
        ball_points.filter(start < stop)
        .withColumn("block", block_id)
        .withColumn("met", F.explode(F.sequence(start, stop - 1)))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .groupBy("ball", "low", "high")
        .applyInArrow(
            compare_blocks, "node long, ball long, crowded boolean, partners long"
        )
        .filter(~is_external | (F.col("partners") > 0))
    )
    core_neighbour_weight = F.col("core_weight") - F.col("weight")
    return pairwise_counts.union(
        ball_points.filter(is_core).select(
            "node", "ball", "crowded", core_neighbour_weight
        )
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    return (
        members.select("ball", F.posexplode("vector").alias("axis", "value"))
        .groupBy("ball", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy("ball")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "vector"
            )
        )
    )


def _with_centroid_angles(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each member's ``angle`` to its centroid, or pi if the centroid is the zero vector."""

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_vector_length(batches):
            cosines = (
                normalise_vectors(batch["vector"]) * normalise_vectors(batch["centre"])
            ).sum(axis=1)
            yield batch.drop_columns("centre").append_column(
                "angle", pa.array(_cosines_to_angles(cosines))
            )

    with_centroids = members.join(
        centroids.withColumnRenamed("vector", "centre"), "ball"
    )
    schema = with_centroids.drop("centre").withColumn("angle", F.lit(0.0)).schema
    return with_centroids.mapInArrow(compute_angles, schema)


def _find_cross_ball_candidates(
    members: DataFrame,
    non_members: DataFrame,
    balls: DataFrame,
    graph: DataFrame,
    config: SearchConfig,
    store: Store,
    block_size: int,
) -> DataFrame:
    """Pair each point with other balls that are found in range or contain one of its near neighbours.

    For any two balls, only members of the smaller are candidates for the larger, so links between
    them are counted once.
    """
    points = members.join(balls.select("ball", "size"), "ball").select(
        *_POINT_COLUMNS, "size", "ball"
    )
    points = points.union(non_members.select(*_POINT_COLUMNS, F.lit(0), F.lit(0)))

    min_cosine = math.cos(min(2 * math.acos(config.threshold), math.pi))
    memberships = members.select(F.col("node").alias("other"), "ball")
    graph_candidates = (
        graph.filter(F.col("cosine") >= min_cosine)
        .join(memberships, "other")
        .select("node", "ball")
    )
    candidates = graph_candidates.union(
        _find_nearby_balls(points, balls, config, store, block_size)
    ).distinct()
    return (
        candidates.join(
            points.select(*_POINT_COLUMNS, F.array("size", "ball").alias("home")),
            "node",
        )
        .join(balls.select("ball", "size"), "ball")
        .filter(F.col("home") < F.array("size", "ball"))
    )


def _find_nearby_balls(
    points: DataFrame,
    balls: DataFrame,
    config: SearchConfig,
    store: Store,
    block_size: int,
) -> DataFrame:
    """Find balls in range of each point by comparing it with the centroids in its LSH buckets.

    Buckets use just enough hash bits to hold about one block of centroids each, so the work per
    point does not grow with the number of balls. The search is exact if all centroids fit in one
    block.
    """
    num_bits = ((balls.count() - 1) // block_size).bit_length()
    points_and_centroids = points.drop("weight").unionByName(
        balls, allowMissingColumns=True
    )
    bucket_key = F.array(
        F.size("vector"), "tree", F.shiftright("code", CODE_BITS - num_bits)
    )
    bucketed = (
        store(
            with_lsh_codes(
                points_and_centroids, config.trees if num_bits else 1, seed=config.trees
            )
        )
        .select("*", F.posexplode("codes").alias("tree", "code"))
        .withColumns({"cell": bucket_key, "node": F.coalesce("node", "ball")})
        .drop("codes", "tree", "code")
    )
    is_centroid = F.isnotnull("reach")
    block_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count_if(is_centroid) / block_size).alias("left_blocks"),
        F.ceil(F.count_if(~is_centroid) / block_size).alias("right_blocks"),
    )
    bucketed = bucketed.join(
        store(block_counts.filter("left_blocks > 0 and right_blocks > 0")), "cell"
    )

    def match_points_to_balls(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["reach"].is_null())
        centroids = tile.filter(tile["reach"].is_valid())
        query_idx = centroid_idx = np.empty(0, np.int64)
        if len(centroids) and len(queries):
            angles = _cosines_to_angles(
                normalise_vectors(queries["vector"])
                @ normalise_vectors(centroids["vector"]).T
            )
            is_other_ball = (
                queries["ball"].to_numpy()[:, None] != centroids["ball"].to_numpy()
            )
            is_smaller = (
                queries["size"].to_numpy()[:, None]
                < centroids["size"].to_numpy() + is_other_ball
            )
            query_idx, centroid_idx = np.nonzero(
                (angles <= centroids["reach"].to_numpy()) & is_smaller
            )
        return pa.table(
            {
                "node": queries["node"].take(query_idx),
                "ball": centroids["ball"].take(centroid_idx),
            }
        )

    tiles = union_all(
        assign_tiles(bucketed.filter(is_centroid), bucketed.filter(~is_centroid))
    )
    return tiles.groupBy("cell", *TILE_COLUMNS).applyInArrow(
        match_points_to_balls, "node long, ball long"
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.nan_to_num(cosines, nan=-1).clip(-1, 1))
