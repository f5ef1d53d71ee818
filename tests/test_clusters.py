"""Tests for marker clustering and sampling against brute-force results over all markers."""

import math
from collections import Counter, defaultdict

import numpy as np

from stallwise import Marketplace, Warehouse
from stallwise.operators import clusters, locations
from stallwise.operators.relational import create_small_table
from stallwise.plans import maps
from stallwise.plans.sql import render_query, load_query
from tests.comparing import assert_rows, rows_of, run_sql


def load_markers(data_dir: str) -> np.ndarray:
    return np.array(
        rows_of(run_sql(render_query("SELECT lat, lng FROM markers"), data_dir))
    )


def group_by_cell(
    markers: np.ndarray, cells_per_degree: int
) -> dict[tuple[int, int], list]:
    cells = defaultdict(list)
    for lat, lng in markers:
        cells[
            math.floor(lat * cells_per_degree), math.floor(lng * cells_per_degree)
        ].append((lat, lng))
    return cells


def make_points_df(spark, points):
    return create_small_table(spark, points, "lat double, lng double")


def test_aggregations_accept_raw_or_preaggregated_markers(awkward):
    tables = (awkward.orders, awkward.customers, awkward.geolocation)
    for aggregate in (locations.order_heat, clusters.marker_clusters):
        assert_rows(
            aggregate(locations.marker_points(*tables)),
            aggregate(locations.counted_markers(*tables)),
        )


def test_heatmaps_can_be_built_from_unaggregated_locations(spark, awkward_dir):
    markers = locations.select_valid_points(maps.order_locations(spark, awkward_dir))
    assert_rows(locations.order_heat(markers), maps.order_heat(spark, awkward_dir))
    prices = maps.order_location_prices(spark, awkward_dir)
    assert_rows(
        locations.build_location_price_heatmap(prices),
        maps.price_heat(spark, awkward_dir),
    )


def test_cluster_levels_are_partitioned_by_zoom(spark, awkward_dir, tmp_path):
    levels = maps.marker_cluster_levels(spark, awkward_dir, str(tmp_path))
    (folder,) = Warehouse(spark, str(tmp_path)).table("marker_cluster_levels").folders()
    assert_rows(
        spark.read.parquet(f"{folder}/zoom=7"), levels.where("zoom = 7").drop("zoom")
    )


def test_hotspots_match_reference_connected_components(spark, data_dir):
    markers = load_markers(data_dir)
    dense_cells = {
        cell: points
        for cell, points in group_by_cell(markers, 16).items()
        if len(points) * 10_000 >= len(markers)
    }
    areas = []
    for y, x in dense_cells:
        neighbours = {(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)}
        adjacent = [area for area in areas if area & neighbours]
        areas = [area for area in areas if not area & neighbours] + [
            {(y, x)}.union(*adjacent)
        ]
    expected = []
    for area in areas:
        points = np.concatenate([dense_cells[cell] for cell in area])
        expected.append((*min(area), len(area), len(points), *points.mean(axis=0)))
    assert_rows(maps.order_hotspots(spark, data_dir), expected)


def test_diagonal_chain_forms_one_hotspot_and_splits_at_sparse_cell(spark):
    chain = [(step + 0.5, -step - 0.5) for step in range(3000)]
    single_hotspot = clusters.find_order_hotspots(
        make_points_df(spark, chain), cell_degrees=1
    )
    assert_rows(single_hotspot.drop("centre_lat", "centre_lng"), [(0, -1, 3000, 3000)])

    sparse_middle_df = make_points_df(spark, chain[:5] + (chain[:2] + chain[3:5]) * 9)
    split_hotspots = clusters.find_order_hotspots(
        sparse_middle_df, cell_degrees=1, one_in=10
    )
    assert_rows(
        split_hotspots.drop("centre_lat", "centre_lng"),
        [(0, -1, 2, 20), (3, -4, 2, 20)],
    )


def test_centroids_match_reference_k_means(spark, data_dir):
    markers = load_markers(data_dir)
    cells = group_by_cell(markers, 1)
    densest = sorted(cells, key=lambda cell: (-len(cells[cell]), cell))[:20]
    centroids, labels = (
        np.array([np.mean(cells[cell], axis=0) for cell in densest]),
        None,
    )
    for _ in range(50):
        distances = np.square(markers[:, None] - centroids).sum(axis=2)
        previous_labels, labels = labels, distances.argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = markers[labels == label].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    expected = [
        (i + 1, *centroid, int((labels == i).sum()))
        for i, centroid in enumerate(centroids)
    ]
    assert_rows(maps.marker_centres(spark, data_dir), expected)


def test_equidistant_marker_is_assigned_to_lowest_centroid_id(spark):
    markers = make_points_df(spark, [(0.0, 4.0)] * 3 + [(0.0, 0.0)] * 2 + [(0.0, 2.0)])
    assert_rows(
        clusters.compute_marker_centroids(markers, k=2),
        [(1, 0.0, 3.5, 4), (2, 0.0, 0.0, 2)],
    )


def project_to_pixels(markers: np.ndarray, zoom: int) -> np.ndarray:
    lat = np.radians(np.clip(markers[:, 0], -85.0511287798, 85.0511287798))
    x = markers[:, 1] / 360 + 0.5
    y = 0.5 - np.arcsinh(np.tan(lat)) / (2 * np.pi)
    return np.floor(np.column_stack([x, y]) * 256 * 2**zoom).astype(np.int64)


def test_radius_clusters_are_separated_and_assign_markers_to_nearest_anchor(
    spark, data_dir
):
    points, weights = np.unique(load_markers(data_dir), axis=0, return_counts=True)
    result = maps.marker_radius_clusters(spark, data_dir).toArrow().to_pandas()
    assert sorted(result["zoom"].unique()) == list(range(4, 14))
    for zoom, level in result.sort_values(["anchor_x", "anchor_y"]).groupby("zoom"):
        anchors = level[["anchor_x", "anchor_y"]].to_numpy()
        pixels = project_to_pixels(points, zoom)
        assert (
            np.square(anchors[:, None] - anchors).sum(axis=2) <= 80**2
        ).sum() == len(anchors)

        squared_distances = np.square(pixels[:, None] - anchors).sum(axis=2)
        nearest = squared_distances.argmin(axis=1)
        counts = np.bincount(nearest, weights)
        assert squared_distances.min(axis=0).max() == 0
        assert (
            level["radius_pixels"].max()
            == math.sqrt(squared_distances.min(axis=1).max())
            <= 80
        )
        assert level["marker_count"].tolist() == counts.tolist()
        for axis, column in enumerate(["centre_lat", "centre_lng"]):
            assert np.allclose(
                level[column], np.bincount(nearest, weights * points[:, axis]) / counts
            )


def test_neighbours_across_cell_boundary_share_cluster_at_low_zoom_only(spark):
    markers = make_points_df(spark, [(0.01, 0.01), (-0.01, -0.01)])
    result = clusters.cluster_markers_by_radius(markers, zooms=[4, 13])
    assert_rows(result.select("zoom", "marker_count"), [(4, 2), (13, 1), (13, 1)])


def test_sample_has_exact_size_and_is_representative(spark, supplied_dir):
    markers = rows_of(run_sql(load_query("marker_points"), supplied_dir))
    year_query = "SELECT order_id, year(order_purchase_timestamp) FROM typed_orders"
    year_by_order = dict(rows_of(run_sql(render_query(year_query), supplied_dir)))
    market = Marketplace.from_folder(spark, supplied_dir)
    small_sample_df = locations.sample_markers(
        market.orders, market.customers, market.geolocation, 10_000
    )
    for size, sample_df in (
        (30_000, maps.marker_sample(spark, supplied_dir)),
        (10_000, small_sample_df),
    ):
        sample = rows_of(sample_df)
        assert len(sample) == min(size, len(markers))
        assert Counter(sample) <= Counter(markers)
        for key_fn in (
            lambda row: year_by_order[row[0]],
            lambda row: (row[1] // 1, row[2] // 1),
        ):
            sample_counts = Counter(map(key_fn, sample))
            total_counts = Counter(map(key_fn, markers))
            for key, count in total_counts.items():
                assert (
                    abs(sample_counts[key] / len(sample) - count / len(markers)) <= 0.02
                )


def test_sample_depends_on_seed_but_not_on_partitioning(awkward):
    tables = (awkward.orders, awkward.customers, awkward.geolocation)
    sample = rows_of(locations.sample_markers(*tables, size=200))
    assert_rows(
        locations.sample_markers(*(table.repartition(7) for table in tables), size=200),
        sample,
    )
    assert Counter(
        rows_of(locations.sample_markers(*tables, size=200, seed=1))
    ) != Counter(sample)


def test_sample_returns_all_markers_when_size_exceeds_row_count(spark, awkward_dir):
    assert_rows(
        maps.marker_sample(spark, awkward_dir), maps.marker_points(spark, awkward_dir)
    )
