"""Order location datasets: the location fact table, markers, heatmaps and state choropleths.

Customers are located only by zip prefix, and each prefix has many geolocation points. An order
therefore produces one *marker* per point in its prefix with both coordinates, including duplicates.

Aggregations accept either one row per marker (:func:`marker_points`) or pre-aggregated markers
(:func:`counted_markers`). The pre-aggregated form is no larger than the geolocation table,
regardless of order volume.

``orders`` may also be the materialised output of :func:`join_order_customers`, so several maps can
reuse that join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions import dates
from stallwise.functions.measures import money_mean, pooled_mean
from stallwise.operators.ranking import take_first_rows
from stallwise.operators.relational import drop_missing, rename_columns
from stallwise.operators.reports import count_rows_per_state
from stallwise.operators.skew import DetailTable, join_details
from stallwise.schemas import PURCHASED_AT, ZIP_PREFIX
from stallwise.session import checkpoint_dataframe

# Maximum number of markers a browser map can render smoothly.
SAMPLE_SIZE = 30_000

POINT_COLUMN_RENAMES = {
    "geolocation_zip_code_prefix": ZIP_PREFIX,
    "geolocation_lat": "lat",
    "geolocation_lng": "lng",
}
_ORDER_CUSTOMER_COLUMNS = ("order_id", "customer_id", "customer_unique_id", ZIP_PREFIX)
_COORDINATE_COLUMNS = ("geolocation_lat", "geolocation_lng")


def join_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order with its buyer ID and zip prefix, both null if no customer matches."""
    if _has_customer_columns(orders):
        return orders
    return orders.join(customers, "customer_id", "left").select(
        *_ORDER_CUSTOMER_COLUMNS
    )


def join_order_locations(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Left join the output of :func:`join_order_customers` to geolocation points on zip prefix."""
    return _join_geolocation(
        join_order_customers(orders, customers), geolocation
    ).select(*_ORDER_CUSTOMER_COLUMNS, *_COORDINATE_COLUMNS, "geolocation_city")


def order_location_prices(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the location fact table by joining items and points to :func:`join_order_customers`.

    Points are joined last so the fanned-out rows are never shuffled or sorted. Each partition is
    ordered by zip prefix so repeated points compress well in the output files.
    """
    item_details = DetailTable(
        items.select("order_id", "price", "freight_value"), optional=True
    )
    order_items = join_details(
        join_order_customers(orders, customers), "order_id", [item_details]
    )
    # The no-op, partition-dependent filter stops Spark from eliminating the sort before the join.
    sorted_items = order_items.sortWithinPartitions(ZIP_PREFIX).filter(
        F.spark_partition_id() >= 0
    )
    return _join_geolocation(sorted_items, geolocation).select(
        *_ORDER_CUSTOMER_COLUMNS, *_COORDINATE_COLUMNS, "price", "freight_value"
    )


def select_valid_points(geolocation: DataFrame) -> DataFrame:
    """Select the zip prefix, ``lat`` and ``lng`` of points that have both coordinates.

    Also accepts the output of :func:`join_order_locations`, returning the orders' markers.
    """
    points = rename_columns(geolocation, POINT_COLUMN_RENAMES).select(
        *POINT_COLUMN_RENAMES.values()
    )
    return drop_missing(points, ["lat", "lng"])


def marker_points(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return one row per marker with its ``order_id``, ``lat`` and ``lng``."""
    markers = orders.join(customers, "customer_id").join(
        select_valid_points(geolocation), ZIP_PREFIX
    )
    return markers.select("order_id", "lat", "lng")


def counted_markers(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame, **within: Column
) -> DataFrame:
    """Return the ``marker_count`` per valid point, optionally grouped by the ``within`` columns.

    Orders are pre-aggregated by account and then by prefix, so a hot key is one row in each join.
    """
    counts = orders.withColumns({**within, "count": F.lit(1)})
    if not _has_customer_columns(orders):
        counts = (
            counts.groupBy("customer_id", *within)
            .count()
            .join(customers, "customer_id")
        )
    return (
        counts.groupBy(ZIP_PREFIX, *within)
        .agg(F.sum("count").alias("marker_count"))
        .join(select_valid_points(geolocation), ZIP_PREFIX)
    )


def with_marker_count(markers: DataFrame) -> DataFrame:
    """Add a ``marker_count`` of 1, leaving pre-aggregated markers unchanged."""
    if "marker_count" in markers.columns:
        return markers
    return markers.withColumn("marker_count", F.lit(1).cast("bigint"))


def order_heat(markers: DataFrame, *within: str) -> DataFrame:
    """Count the markers at each coordinate pair as ``order_count``."""
    grouped_markers = with_marker_count(markers).groupBy(*within, "lat", "lng")
    return grouped_markers.agg(F.sum("marker_count").alias("order_count"))


def build_monthly_order_heatmap(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Build a heatmap per purchase month, with ``intensity`` normalised to a monthly peak of 1."""
    month = dates.year_month(F.col(PURCHASED_AT))
    markers = counted_markers(orders, customers, geolocation, year_month=month)
    heatmap = order_heat(markers, "year_month")
    peaks = heatmap.groupBy("year_month").agg(F.max("order_count").alias("peak"))
    intensity = F.col("order_count") / F.col("peak")
    return heatmap.join(peaks, "year_month").select(
        *heatmap.columns, intensity.alias("intensity")
    )


def price_heat(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the ``mean_price`` at each coordinate pair over all marker-item combinations."""
    sum_exprs = [F.sum("total").alias("total"), F.sum("prices").alias("prices")]
    prices = (
        items.groupBy("order_id")
        .agg(F.sum("price").alias("total"), F.count("price").alias("prices"))
        .filter(F.col("prices") > 0)
        .join(orders, "order_id")
    )
    if not _has_customer_columns(orders):
        prices = (
            prices.groupBy("customer_id").agg(*sum_exprs).join(customers, "customer_id")
        )
    prices = prices.groupBy(ZIP_PREFIX).agg(*sum_exprs)
    grouped_prices = prices.join(select_valid_points(geolocation), ZIP_PREFIX).groupBy(
        "lat", "lng"
    )
    return grouped_prices.agg(pooled_mean("total", "prices").alias("mean_price"))


def build_location_price_heatmap(location_prices: DataFrame) -> DataFrame:
    """Compute :func:`price_heat` from a materialised location fact table or any subset of it."""
    points = drop_missing(
        rename_columns(location_prices, POINT_COLUMN_RENAMES), ["lat", "lng", "price"]
    )
    return points.groupBy("lat", "lng").agg(money_mean("price").alias("mean_price"))


def sample_markers(
    orders: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` markers, or all if there are fewer.

    Each marker is hashed to a sample key and the smallest keys are selected, so the result is
    independent of row order and partitioning. A threshold filters the keys before the final sort.
    It has a margin of ten standard deviations and is skipped if too few markers pass.
    """
    point_counts = (
        select_valid_points(geolocation).groupBy(*POINT_COLUMN_RENAMES.values()).count()
    )
    points = point_counts.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "count"))
    )
    sample_key = (
        F.xxhash64(F.lit(seed), "order_id", "lat", "lng", "copy_no") / 2.0**64 + 0.5
    )
    markers = orders.join(customers, "customer_id").join(points, ZIP_PREFIX)
    candidates = markers.select(sample_key.alias("lot"), "order_id", "lat", "lng")

    total = (
        counted_markers(orders, customers, geolocation)
        .agg(F.sum("marker_count"))
        .first()[0]
    )
    oversample_size = size + 10 * math.sqrt(size) + 100
    if total and total > oversample_size:
        prefiltered = checkpoint_dataframe(
            candidates.filter(F.col("lot") <= oversample_size / total)
        )
        if prefiltered.count() >= size:
            candidates = prefiltered
    return take_first_rows(candidates, size, candidates.columns).drop("lot")


def build_customer_state_map(boundaries: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each state's boundary with its ``customer_count``, null if it has no customers."""
    counts = count_rows_per_state(customers, "customer_state", "customer_count")
    return boundaries.join(counts, "state", "left")


def build_seller_state_map(boundaries: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each state's boundary with its ``seller_count``, null if it has no sellers."""
    return boundaries.join(
        count_rows_per_state(sellers, "seller_state", "seller_count"), "state", "left"
    )


def _has_customer_columns(orders: DataFrame) -> bool:
    return tuple(orders.columns) == _ORDER_CUSTOMER_COLUMNS


def _join_geolocation(df: DataFrame, geolocation: DataFrame) -> DataFrame:
    points = rename_columns(geolocation, {"geolocation_zip_code_prefix": ZIP_PREFIX})
    return df.join(points, ZIP_PREFIX, "left")
