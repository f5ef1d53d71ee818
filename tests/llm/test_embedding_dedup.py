"""Tests for NN-descent deduplication against a brute-force all-pairs baseline."""

import numpy as np
import pytest

from stallwise.llm import crowds, embedding_dedup, nn_descent, queries, recall
from stallwise.llm.crowds import count_partners, build_ball_cover
from stallwise.llm.embedding_dedup import find_near_duplicate_vectors
from stallwise.llm.nn_descent import SearchConfig
from stallwise.llm.recall import RecallConfig, LowRecallError
from stallwise.llm.tables import stored
from stallwise.operators.relational import create_small_table
from tests.comparing import assert_rows, rows_of
from tests.llm.corpora import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>"
RECALL_COLUMNS = "audited_recall", "probe_recall"


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (np.einsum("ik,jk->ij", unit_vectors, unit_vectors) >= 0.95) & ~np.identity(
        len(unit_vectors), bool
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = build_adjacency_matrix(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def make_clustered_vectors(sizes_and_noise: list[tuple[int, float]]) -> np.ndarray:
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=32) + rng.normal(scale=noise, size=(size, 32))
        for size, noise in sizes_and_noise
    ]
    return rng.permutation(np.vstack(clusters))


def make_embeddings_df(spark, vectors: np.ndarray):
    return table(spark, enumerate(vectors.tolist()), SCHEMA)


def test_embedding_dedup_matches_brute_force(spark, supplied_dir):
    rows = rows_of(
        queries.read_table(spark, supplied_dir, "embeddings").orderBy("vec_id")
    )
    baseline = brute_force_dedup(np.array([row[1] for row in rows]))
    expected = [
        (rows[node][0], degree, rows[root][0], is_kept)
        for node, degree, root, is_kept in baseline
    ]
    assert_rows(
        queries.embedding_dedup(spark, supplied_dir).drop(*RECALL_COLUMNS), expected
    )


def test_handles_pairs_duplicates_growing_neighbor_lists_and_dense_clusters(
    spark, as_if_large
):
    sizes_and_noise = [
        (300, 0.15),
        (200, 0.0),
        (40, 0.1),
        (12, 0.2),
        *[(2, 0.22)] * 100,
        (400, 9.0),
    ]
    vectors = make_clustered_vectors(sizes_and_noise)
    vectors = np.vstack([vectors, vectors[:100], 3 * vectors[100:120]])
    result = find_near_duplicate_vectors(make_embeddings_df(spark, vectors))
    assert_rows(
        result.drop("probe_recall"), [(*row, 1.0) for row in brute_force_dedup(vectors)]
    )


def test_nn_descent_recovers_from_poor_initial_graph_and_audit_detects_low_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "_LEAF_SIZE", 6)
    vectors = np.random.default_rng(1).normal(size=(1500, 5))
    true_degrees = build_adjacency_matrix(vectors).sum(axis=1)

    def measure_recall(config: RecallConfig) -> tuple[float, float, float]:
        result = find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors), SearchConfig(trees=2), config, 1
        )
        rows = sorted(result.collect())
        degrees = np.array([row.n_links for row in rows])
        assert (degrees <= true_degrees).all()
        return (
            np.mean(degrees[true_degrees > 0] / true_degrees[true_degrees > 0]),
            *rows[0][-2:],
        )

    true_recall, audited_recall, _ = measure_recall(RecallConfig())
    assert audited_recall == pytest.approx(true_recall) and true_recall > 0.98
    monkeypatch.setattr(embedding_dedup, "_PATIENCE", 0)
    true_recall, audited_recall, probe_recall = measure_recall(
        RecallConfig(min_recall=0, min_probe_recall=0)
    )
    assert (
        audited_recall == pytest.approx(true_recall)
        and probe_recall < true_recall < 0.6
    )
    with pytest.raises(LowRecallError):
        measure_recall(RecallConfig())


def test_probes_prevent_early_stopping_when_fixed_sample_has_no_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "_LEAF_SIZE", 64)
    monkeypatch.setattr(embedding_dedup, "_PATIENCE", 0)
    sample_sizes = []
    original_true_partners = recall._true_partners

    def spy_true_partners(sample, *args):
        sample_sizes.append(len(sample))
        return original_true_partners(sample, *args)

    monkeypatch.setattr(recall, "_true_partners", spy_true_partners)
    vectors = make_clustered_vectors([(3000, 9.0), *[(2, 0.1)] * 5])
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors),
        SearchConfig(trees=2),
        RecallConfig(sample=5),
    )
    assert_rows(result.drop(*RECALL_COLUMNS), brute_force_dedup(vectors))
    assert len(sample_sizes) > 1 and set(sample_sizes) == {5}


def test_exact_counting_is_limited_to_dense_region_of_large_component(
    spark, monkeypatch
):
    counted_nodes = set()

    def spy_count_partners(*args):
        counts = stored(count_partners(*args))
        counted_nodes.update(row.node for row in counts.collect())
        return counts

    monkeypatch.setattr(crowds, "count_partners", spy_count_partners)
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.normal(size=(1500, 4)), 1 + rng.normal(size=(80, 4)) / 20])
    expected = brute_force_dedup(vectors)
    assert sum(row[2] == expected[-1][2] for row in expected) > 1500
    assert_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors)).drop(
            *RECALL_COLUMNS
        ),
        expected,
    )
    assert 80 <= len(counted_nodes) < 130


def count_neighbors_in_small_blocks(spark, vectors: np.ndarray, weights: np.ndarray):
    """Return a ball cover of the vectors and each vector's weighted neighbor count."""
    rows = [
        (7, node, int(weights[node]), vector)
        for node, vector in enumerate(vectors.tolist())
    ]
    points = create_small_table(
        spark, rows, "crowd long, node long, weight long, vector array<double>"
    )
    ball_cover = stored(build_ball_cover(points, 0.95, stored, block_size=16))
    empty_graph = create_small_table(spark, [], "node long, other long, cosine double")
    counts = count_partners(
        ball_cover, points.limit(0), empty_graph, SearchConfig(trees=16), stored, 16
    )
    return ball_cover, counts.groupBy("node").sum("partners")


@pytest.mark.parametrize(
    "shapes", [[(150, 0.17)], [(6, 0.22)] * 30], ids=["one crowd", "many"]
)
def test_dense_cluster_neighbor_counts_are_exact_with_small_blocks(spark, shapes):
    vectors = make_clustered_vectors(shapes)
    weights = np.arange(len(vectors)) % 3 + 1
    _, neighbor_counts = count_neighbors_in_small_blocks(spark, vectors, weights)
    assert_rows(
        neighbor_counts, enumerate((build_adjacency_matrix(vectors) @ weights).tolist())
    )


def test_tight_cluster_forms_single_ball_across_blocks(spark):
    ball_cover, _ = count_neighbors_in_small_blocks(
        spark, make_clustered_vectors([(400, 0.05)]), np.ones(400)
    )
    assert_rows(ball_cover.groupBy("ball").count().drop("ball"), [(400,)])


def sample_vectors_at_angle(
    centre: np.ndarray, angle: float, size: int, seed: int
) -> np.ndarray:
    """Sample unit vectors at ``angle`` to ``centre``, which lies in the plane of the first two axes."""
    orthogonal = np.random.default_rng(seed).normal(size=(size, len(centre)))
    orthogonal[:, :2] = 0
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.cos(angle) * centre + np.sin(angle) * orthogonal


def make_unit_vector(angle: float) -> np.ndarray:
    return np.pad([np.cos(angle), np.sin(angle)], (0, 62))


def assert_one_exact_component(result, vectors: np.ndarray) -> None:
    match_counts = np.concatenate(
        [(chunk @ vectors.T >= 0.95).sum(1) for chunk in np.array_split(vectors, 20)]
    )
    rows = sorted(result.collect())
    mismatches = sum(
        row.n_links != count - 1 for row, count in zip(rows, match_counts, strict=True)
    )
    assert (mismatches, sum(row.kept for row in rows)) == (0, 1)
    assert {row.component_id for row in rows} == {0}


def test_boundary_vectors_merge_into_large_dense_cluster(spark):
    # Reusing the seed aligns each boundary vector with one cluster member, its only neighbor.
    vectors = np.vstack(
        [
            sample_vectors_at_angle(make_unit_vector(0), 0.1, 10_000, 0),
            sample_vectors_at_angle(make_unit_vector(0), 0.41, 60, 0),
        ]
    )
    assert_one_exact_component(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors)), vectors
    )


def hide_pairs(monkeypatch, condition: str) -> None:
    """Patch NN-descent to exclude candidate pairs that match ``condition``."""

    def improve_with_filtered_pairs(graph, pairs, config):
        return nn_descent.improved(graph, pairs.filter(f"not ({condition})"), config)

    monkeypatch.setattr(embedding_dedup, "improved", improve_with_filtered_pairs)


def test_merges_adjacent_clusters_and_chain_without_nn_descent(spark, monkeypatch):
    cluster_a = [
        *sample_vectors_at_angle(make_unit_vector(0), 0.05, 299, 0),
        make_unit_vector(0.1),
    ]
    cluster_b = [
        *sample_vectors_at_angle(make_unit_vector(0.51), 0.05, 299, 1),
        make_unit_vector(0.41),
    ]
    vectors = np.array(
        [*cluster_a, *cluster_b, make_unit_vector(-0.3), make_unit_vector(-0.6)]
    )
    is_input_pair = "node between 0 and 601 and other between 0 and 601"
    hide_pairs(
        monkeypatch,
        f"{is_input_pair} and (node div 300 != other div 300 or node >= 600)",
    )
    assert_one_exact_component(
        find_near_duplicate_vectors(make_embeddings_df(spark, vectors)), vectors
    )


def get_audited_recall(
    spark, vectors: np.ndarray, neighbor_counts: np.ndarray, size: int
) -> float:
    """Return the audited recall of a search that found ``neighbor_counts`` neighbors per vector."""
    counts = neighbor_counts.tolist()
    rows = [
        (node, 1, vector, counts[node], counts[node] >= 64)
        for node, vector in enumerate(vectors.tolist())
    ]
    schema = (
        "node long, weight long, vector array<double>, partners long, crowded boolean"
    )
    points_with_counts = create_small_table(spark, rows, schema).coalesce(2)
    points = points_with_counts.select("node", "weight", "vector")
    return recall.estimate_recall(
        points_with_counts.drop("vector"), points, 0.95, size, seed=0
    )


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark):
    vectors = make_clustered_vectors([(1000, 0.01), *[(2, 0.01)] * 15])
    neighbor_counts = build_adjacency_matrix(vectors).sum(axis=1)
    neighbor_counts[np.flatnonzero(neighbor_counts == 1)[:10]] = 0
    assert get_audited_recall(
        spark, vectors, neighbor_counts, size=2000
    ) == pytest.approx(2 / 3)


def test_cosine_threshold_is_inclusive_lower_bound(spark):
    vectors = np.array(
        [[1, 0, 0, 0], [1, 1, 1, 1], [-1, 0, 0, 0], [-1 + 1e-12, -1, -1, -1]]
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), SearchConfig(threshold=0.5)
    )
    assert_rows(result.select("vec_id", "n_links"), [(0, 1), (1, 1), (2, 0), (3, 0)])


def test_handles_invalid_and_extreme_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0], [-1.0, -1.0], [1.0] * 20_000]
    rows = [
        *enumerate(invalid),
        *enumerate(valid, 20),
        (22, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, 24)]
    expected += [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)]
    assert_rows(
        find_near_duplicate_vectors(table(spark, rows, SCHEMA)).drop(*RECALL_COLUMNS),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_vectors(table(spark, [], SCHEMA)), [])
