"""Marker clustering by grid cell, hotspot, k-means and pixel radius.

``markers`` have ``lat`` and ``lng`` columns and may be pre-aggregated (see
:mod:`stallwise.operators.locations`). A cluster's centroid is always the mean of its markers.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.geometry import grid_index, pixel_x, pixel_y
from stallwise.operators.locations import order_heat, with_marker_count
from stallwise.operators.ranking import take_first_rows
from stallwise.operators.relational import create_small_table
from stallwise.schemas import ZIP_PREFIX
from stallwise.session import checkpoint_dataframe

# Country to street level. Cells are 4 degrees wide at zoom 4, and the width halves at each level.
ZOOM_LEVELS = range(4, 14)
_CELL_DEGREES_AT_ZOOM_0 = 64.0

MAX_DENSE_CELLS = 1_000_000

Cell = tuple[int, int]
Centroid = tuple[float, float]
_CELL_COLUMNS = ["cell_y", "cell_x"]


def marker_clusters(markers: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Return the ``marker_count`` and centroid of each non-empty grid cell."""
    return (
        with_marker_count(markers)
        .groupBy(*_grid_cell(cell_degrees))
        .agg(*_count_and_centroid_aggs())
    )


def marker_cluster_levels(
    markers: DataFrame, zooms: Iterable[int] = ZOOM_LEVELS
) -> DataFrame:
    """Cluster markers by grid cell at each zoom level, with a distinct order count per cell.

    Expects the output of :func:`stallwise.operators.locations.counted_markers`. Each order has one
    zip prefix, so orders are summed over a cell's distinct prefixes without deduplicating order IDs.
    """
    cell_degrees = _CELL_DEGREES_AT_ZOOM_0 / F.pow(F.lit(2.0), "zoom")
    marker_count, centroid_lat, centroid_lng = _count_and_centroid_aggs(
        "centre_lat", "centre_lng"
    )
    return (
        _explode_zoom_levels(markers, zooms)
        .groupBy("zoom", *_grid_cell(cell_degrees), ZIP_PREFIX)
        .agg(F.max("marker_count").alias("order_count"), *_count_and_centroid_aggs())
        .groupBy("zoom", *_CELL_COLUMNS)
        .agg(
            marker_count,
            F.sum("order_count").alias("order_count"),
            centroid_lat,
            centroid_lng,
        )
    )


def build_smoothed_heatmap(
    markers: DataFrame, cell_degrees: float = 1 / 16, radius: int = 2
) -> DataFrame:
    """Build a heatmap by smoothing each cell's marker count over cells up to ``radius`` away.

    Uses a binomial kernel, a discrete approximation of a Gaussian. Its weights sum to 1, so the
    total ``density`` equals the total marker count.
    """
    kernel = F.lit(
        [math.comb(2 * radius, step) / 4**radius for step in range(2 * radius + 1)]
    )
    weighted_cells = marker_clusters(markers, cell_degrees).select(
        "*",
        F.posexplode(kernel).alias("step_y", "weight_y"),
        F.posexplode(kernel).alias("step_x", "weight_x"),
    )
    return weighted_cells.groupBy(
        (F.col("cell_y") + F.col("step_y") - radius).alias("cell_y"),
        (F.col("cell_x") + F.col("step_x") - radius).alias("cell_x"),
    ).agg(F.expr("sum(marker_count * weight_y * weight_x)").alias("density"))


def find_order_hotspots(
    markers: DataFrame, cell_degrees: float = 1 / 16, one_in: int = 10_000
) -> DataFrame:
    """Find regions of dense cells that share an edge or corner, each keyed by its minimum cell.

    A cell is dense if it contains at least ``1 / one_in`` of all markers. There are at most
    ``one_in`` such cells regardless of input size, so their indices are collected and connected
    components are computed on the driver. This avoids a long sequence of small Spark jobs.
    """
    if one_in > MAX_DENSE_CELLS:
        raise ValueError(f"one_in may be at most {MAX_DENSE_CELLS}")
    cells = checkpoint_dataframe(marker_clusters(markers, cell_degrees))
    total_markers = cells.agg(F.sum("marker_count")).scalar()
    dense_cells = cells.filter(F.col("marker_count") * one_in >= total_markers).select(
        *_CELL_COLUMNS
    )
    root_by_cell = _find_connected_components(
        {tuple(cell) for cell in dense_cells.collect()}
    )
    membership = create_small_table(
        markers.sparkSession,
        [(*cell, *root) for cell, root in root_by_cell.items()],
        "cell_y bigint, cell_x bigint, first_y bigint, first_x bigint",
    )
    return (
        cells.join(F.broadcast(membership), _CELL_COLUMNS)
        .groupBy(F.col("first_y").alias("cell_y"), F.col("first_x").alias("cell_x"))
        .agg(
            F.count("*").alias("cell_count"),
            *_count_and_centroid_aggs("centre_lat", "centre_lng"),
        )
    )


def _find_connected_components(cells: set[Cell]) -> dict[Cell, Cell]:
    """Map each cell to the minimum cell of its 8-connected component."""
    root_by_cell: dict[Cell, Cell] = {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in root_by_cell:
                root_by_cell[cell] = root
                frontier.extend(product((y - 1, y, y + 1), (x - 1, x, x + 1)))
    return root_by_cell


def compute_marker_centroids(
    markers: DataFrame, k: int = 20, max_iterations: int = 50
) -> DataFrame:
    """Compute ``k`` demand centroids with k-means, initialised from the densest one-degree cells.

    Uses Euclidean distance in degrees. Ties go to the lowest ``centre_no``, and an empty cluster
    keeps its previous centroid. Each iteration is one aggregation over the distinct points that
    returns up to ``k`` rows. MLlib's k-means does not accept both weights and initial centroids.
    """
    points = checkpoint_dataframe(
        order_heat(markers).withColumnRenamed("order_count", "marker_count")
    )
    densest_cells = take_first_rows(
        marker_clusters(points, 1.0), k, [F.desc("marker_count"), *_CELL_COLUMNS]
    )
    centroids = [(cell.centre_lat, cell.centre_lng) for cell in densest_cells.collect()]
    counts, checksums = {}, None
    # Floating-point sums are order-dependent, so detect convergence with a membership checksum.
    aggs = [
        F.bit_xor(F.xxhash64("lat", "lng")).alias("members"),
        *_count_and_centroid_aggs(),
    ]
    for _ in range(max_iterations if centroids else 0):
        clusters = (
            points.groupBy(_nearest_centroid(centroids).alias("centre_no"))
            .agg(*aggs)
            .collect()
        )
        for cluster in clusters:
            centroids[cluster.centre_no - 1] = (cluster.centre_lat, cluster.centre_lng)
        counts = {cluster.centre_no: cluster.marker_count for cluster in clusters}
        prev_checksums = checksums
        checksums = {cluster.centre_no: cluster.members for cluster in clusters}
        if checksums == prev_checksums:
            break
    return create_small_table(
        markers.sparkSession,
        [
            (cluster_id, *centroid, counts.get(cluster_id, 0))
            for cluster_id, centroid in enumerate(centroids, 1)
        ],
        "centre_no int, centre_lat double, centre_lng double, marker_count bigint",
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    squared_distances_sql = ", ".join(
        f"pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2)" for lat, lng in centroids
    )
    squared_distances = F.expr(f"array({squared_distances_sql})")
    return F.array_position(squared_distances, F.array_min(squared_distances))


def cluster_markers_by_radius(
    markers: DataFrame, zooms: Iterable[int] = ZOOM_LEVELS, radius: int = 80
) -> DataFrame:
    """Cluster markers by Web Mercator pixel distance at each zoom level.

    Each cluster has an anchor: a pixel (``anchor_x``, ``anchor_y``) that contains a marker. Anchors
    are more than ``radius`` pixels apart, and each marker is assigned to the nearest one, at most
    ``radius`` away. Unlike grid clustering, this does not split dense areas at cell boundaries.

    Markers are first aggregated by pixel. Pixels are then binned into cells whose diagonal is less
    than the radius, so each cell contains a bounded number of pixels and at most one anchor.
    """
    cell_size = math.floor(radius / math.sqrt(2)) + 1
    pixels = checkpoint_dataframe(
        _explode_zoom_levels(with_marker_count(markers), zooms)
        .groupBy(
            "zoom",
            pixel_x(F.col("lng"), F.col("zoom")).alias("x"),
            pixel_y(F.col("lat"), F.col("zoom")).alias("y"),
        )
        .agg(*_count_and_centroid_aggs())
        .withColumns(
            {
                "cell_x": grid_index(F.col("x"), cell_size),
                "cell_y": grid_index(F.col("y"), cell_size),
            }
        )
    )
    anchors = _select_anchors(pixels, radius)
    nearest_anchor = F.min(
        F.struct(_squared_distance().alias("distance"), "anchor_x", "anchor_y")
    )
    return (
        pixels.join(_explode_neighbour_cells(anchors), _is_within_radius(radius))
        .groupBy(*pixels.columns)
        .agg(nearest_anchor.alias("nearest"))
        .groupBy("zoom", "nearest.anchor_x", "nearest.anchor_y")
        .agg(
            *_count_and_centroid_aggs("centre_lat", "centre_lng"),
            F.sqrt(F.max("nearest.distance")).alias("radius_pixels"),
        )
    )


def _select_anchors(pixels: DataFrame, radius: int) -> DataFrame:
    """Select anchors more than ``radius`` apart, with every pixel within ``radius`` of one.

    Cells are processed in passes following a 3 x 3 grid colouring. Cells in the same pass are more
    than a radius apart, so each can select its highest-count remaining pixel as an anchor in
    parallel. Nine passes always suffice.
    """
    candidates = pixels.select("zoom", *_CELL_COLUMNS, "x", "y", "marker_count")
    for offset_y, offset_x in product(range(3), repeat=2):
        anchors = (
            candidates.filter(
                (F.pmod("cell_y", 3) == offset_y) & (F.pmod("cell_x", 3) == offset_x)
            )
            .groupBy("zoom", *_CELL_COLUMNS)
            .agg(F.max(F.struct("marker_count", "x", "y")).alias("heaviest"))
            .select("zoom", *_CELL_COLUMNS, "heaviest.x", "heaviest.y")
        )
        is_covered = _is_within_radius(radius) & (_squared_distance() > 0)
        candidates = checkpoint_dataframe(
            candidates.join(_explode_neighbour_cells(anchors), is_covered, "left_anti")
        )
    return candidates


def _explode_neighbour_cells(anchors: DataFrame) -> DataFrame:
    """Replicate each anchor across the 5 x 5 neighbourhood of cells that its radius can overlap."""
    return anchors.select(
        F.col("zoom").alias("anchor_zoom"),
        F.col("x").alias("anchor_x"),
        F.col("y").alias("anchor_y"),
        F.explode(F.sequence(F.col("cell_x") - 2, F.col("cell_x") + 2)).alias("near_x"),
        F.explode(F.sequence(F.col("cell_y") - 2, F.col("cell_y") + 2)).alias("near_y"),
    )


def _is_within_radius(radius: int) -> Column:
    same_cell = F.expr("zoom = anchor_zoom AND cell_x = near_x AND cell_y = near_y")
    return same_cell & (_squared_distance() <= radius**2)


def _squared_distance() -> Column:
    return F.expr("(x - anchor_x) * (x - anchor_x) + (y - anchor_y) * (y - anchor_y)")


def _explode_zoom_levels(markers: DataFrame, zooms: Iterable[int]) -> DataFrame:
    return markers.withColumn("zoom", F.explode(F.lit(list(zooms))))


def _grid_cell(cell_degrees: Column | float) -> list[Column]:
    return [
        grid_index(F.col("lat"), cell_degrees).alias("cell_y"),
        grid_index(F.col("lng"), cell_degrees).alias("cell_x"),
    ]


def _count_and_centroid_aggs(
    lat_column: str = "lat", lng_column: str = "lng"
) -> list[Column]:
    weight = F.col("marker_count")
    return [
        F.sum(weight).alias("marker_count"),
        (F.sum(F.col(lat_column) * weight) / F.sum(weight)).alias("centre_lat"),
        (F.sum(F.col(lng_column) * weight) / F.sum(weight)).alias("centre_lng"),
    ]
