"""Near-duplicate vector detection using NN-descent, with recall checked against brute force.

The neighbour graph is refined until it converges (see :mod:`nn_descent`). Links of points that
overflow the maximum neighbour list size are counted separately (see :mod:`crowds`). Recall is then
measured (see :mod:`recall`). If it is too low, the search continues with twice as many random
projections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.components import connected_components
from stallwise.llm.crowds import search_dense_clusters
from stallwise.llm.nn_descent import (
    SearchConfig,
    improved,
    neighbours_of_neighbours,
    generate_initial_pairs,
)
from stallwise.llm.recall import (
    RecallConfig,
    LowRecallError,
    generate_probes,
    probe_recall,
    estimate_recall,
)
from stallwise.llm.tables import Store, deduplicate_by_id, stored, temporary_tables

# Stop NN-descent after this many consecutive iterations that each add at most this fraction of links.
_PATIENCE = 2
_MIN_IMPROVEMENT = 0.001


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    recall_config: RecallConfig = RecallConfig(),
    max_attempts: int = 8,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id``.

    Two vectors are linked if their double-precision cosine similarity is at or above the threshold.
    Links may be missed, but there are no false positives. The smallest id in each component is kept.
    Every row also reports the sample's ``audited_recall`` and the ``probe_recall``. Raises
    :class:`LowRecallError` if the targets in ``recall_config`` are not met after ``max_attempts``.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, has no
    links. Vectors of different lengths are never linked. Identical vectors are deduplicated before
    the search. Rows with a null id are dropped, duplicate ids count once, other columns are ignored,
    and empty input returns no rows.
    """
    if not -1 < config.threshold <= 1 or max_attempts < 1:
        raise ValueError(
            "The threshold must be a cosine, and max_attempts must be positive"
        )
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    vectors = deduplicate_by_id(vectors, "vec_id")

    with temporary_tables(vectors.sparkSession) as store:
        points = store(
            vectors.filter(_is_finite_nonzero(F.col("vector")))
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
        )
        summary, recall_on_sample, recall_on_probes = _search_with_recall_check(
            points, config, recall_config, max_attempts, store
        )

        duplicates = points.filter("weight > 1").select(
            "vector", F.col("node").alias("first_copy")
        )
        component = F.coalesce("component", "node")
        return stored(
            vectors.join(duplicates, "vector", "left")
            .select("vec_id", F.coalesce("first_copy", "vec_id").alias("node"))
            .join(summary, "node", "left")
            .select(
                "vec_id",
                F.zeroifnull(F.col("partners") + F.col("weight") - 1).alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
                F.lit(recall_on_sample).alias("audited_recall"),
                F.lit(recall_on_probes).alias("probe_recall"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _search_with_recall_check(
    points: DataFrame,
    config: SearchConfig,
    recall_config: RecallConfig,
    max_attempts: int,
    store: Store,
) -> tuple[DataFrame, float, float]:
    """Search until the recall targets are met, then return the summary, sample and probe recall."""
    probes = store(generate_probes(points, config.threshold, recall_config.probes))
    probe_ids = F.broadcast(probes.select("node"))
    search_points = points.select("node", "vector", F.lit(True).alias("real")).union(
        probes.select("node", "vector", F.lit(False))
    )
    graph = None
    for attempt in range(max_attempts):
        graph = store(
            improved(
                graph, generate_initial_pairs(search_points, config, attempt), config
            )
        )
        graph = _run_nn_descent(graph, search_points, config, store)
        graph_without_probes = graph.join(probe_ids, "node", "anti").join(
            probe_ids.toDF("other"), "other", "anti"
        )
        summary = store(_summarise_graph(graph_without_probes, points, config, store))

        recall_on_sample = estimate_recall(
            summary, points, config.threshold, recall_config.sample, attempt
        )
        recall_on_probes = probe_recall(probes, graph, summary, config.max_neighbours)
        if (
            recall_on_sample >= recall_config.min_recall
            and recall_on_probes >= recall_config.min_probe_recall
        ):
            return summary, recall_on_sample, recall_on_probes
        config = config._replace(trees=2 * config.trees)
    raise LowRecallError(
        f"Found {recall_on_sample:.1%} of the sampled links and {recall_on_probes:.1%} of the probes"
    )


def _run_nn_descent(
    graph: DataFrame, points: DataFrame, config: SearchConfig, store: Store
) -> DataFrame:
    is_link = (F.col("cosine") >= config.threshold) & (
        F.col("links") < config.max_neighbours
    )
    stalled_steps, num_updates = 0, 1
    while num_updates and stalled_steps < _PATIENCE:
        graph = store(
            improved(graph, neighbours_of_neighbours(graph, points, config), config)
        )
        num_updates, num_new_links, num_links = graph.agg(
            F.count_if("fresh"),
            F.count_if(is_link & F.col("fresh")),
            F.count_if(is_link),
        ).first()
        stalled_steps = (
            stalled_steps + 1 if num_new_links <= _MIN_IMPROVEMENT * num_links else 0
        )
    return graph


def _summarise_graph(
    graph: DataFrame, points: DataFrame, config: SearchConfig, store: Store
) -> DataFrame:
    """Return each point's ``weight``, ``component`` and total linked weight (``partners``).

    The ``crowded`` flag marks saturated points. Their links are counted separately rather than read
    from the graph.
    """
    is_link = F.col("cosine") >= config.threshold
    is_saturated = F.col("links") >= config.max_neighbours
    edges = graph.filter(is_link | F.col("cosine").isNull()).select("node", "other")
    components = connected_components(edges, store)
    saturated = store(
        graph.filter(is_saturated)
        .select("node")
        .distinct()
        .join(components, "node", "left")
        .select("node", F.coalesce("component", "node").alias("crowd"))
    )

    point_stats = points.select(
        "node", "weight", F.lit(False).alias("crowded"), F.lit(0).alias("met")
    )
    if not saturated.isEmpty():
        dense_counts = search_dense_clusters(points, saturated, graph, config, store)
        components = connected_components(
            components.union(dense_counts.select("node", "ball")), store
        )
        dense_totals = dense_counts.groupBy("node").agg(
            F.bool_or("crowded"), F.sum("partners")
        )
        point_stats = points.drop("vector").join(
            dense_totals.toDF("node", "crowded", "met"), "node", "left"
        )
        point_stats = store(point_stats.fillna({"crowded": False, "met": 0}))

    graph_totals = (
        graph.filter(is_link & ~is_saturated)
        .join(
            point_stats.filter("not crowded").select(
                F.col("node").alias("other"), "weight"
            ),
            "other",
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("listed"))
    )
    neighbour_weight = F.col("met") + F.when(F.col("crowded"), 0).otherwise(
        F.zeroifnull("listed")
    )
    return (
        point_stats.join(graph_totals, "node", "left")
        .join(components, "node", "left")
        .select(
            "node", "weight", "component", neighbour_weight.alias("partners"), "crowded"
        )
    )
