"""Datasets for the maps. Orders are used as recorded, without forward-filling nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.operators import clusters, locations, relational
from stallwise.operators.profiling import count_table_rows
from stallwise.plans.ingest import read_boundaries
from stallwise.session import checkpoint_dataframe
from stallwise.sources.marketplace import Marketplace
from stallwise.sources.store import Warehouse


def order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its buyer and zip prefix."""
    market = Marketplace.from_folder(spark, data_dir)
    return locations.join_order_customers(market.orders, market.customers)


def order_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to every geolocation point of its customer's zip prefix."""
    return locations.join_order_locations(*_load_marker_tables(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order locations with coordinates renamed to ``lat`` and ``lng`` for map libraries."""
    return relational.rename_columns(
        order_locations(spark, data_dir), locations.POINT_COLUMN_RENAMES
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the location fact rows that a price map cannot use: a coordinate or price is missing."""
    location_fact = build_location_fact(Marketplace.from_folder(spark, data_dir))
    return relational.drop_missing(
        location_fact, ["geolocation_lat", "geolocation_lng", "price"]
    )


def order_location_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the location fact: orders joined to their geolocation points and item amounts."""
    location_fact = build_location_fact(Marketplace.from_folder(spark, data_dir))
    return Warehouse(spark, output_dir).store("order_location_prices", location_fact)


def customer_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's boundary and customer count for a choropleth map."""
    customers = Marketplace.from_folder(spark, data_dir).customers
    return locations.build_customer_state_map(
        read_boundaries(spark, data_dir), customers
    )


def seller_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's boundary and seller count for a choropleth map."""
    sellers = Marketplace.from_folder(spark, data_dir).sellers
    return locations.build_seller_state_map(read_boundaries(spark, data_dir), sellers)


def marker_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one marker for each pair of an order and a geolocated point of its zip prefix."""
    return locations.marker_points(*_load_marker_tables(spark, data_dir))


def marker_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a uniform, deterministic sample of 30,000 markers, which a browser can still render."""
    return locations.sample_markers(*_load_marker_tables(spark, data_dir))


def order_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markers at each exact point, for use as heatmap weights."""
    return locations.order_heat(_load_weighted_markers(spark, data_dir))


def smoothed_order_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order heatmap as a smoothed grid, so the browser need not smooth every point."""
    return clusters.build_smoothed_heatmap(_load_weighted_markers(spark, data_dir))


def monthly_order_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one heatmap frame per purchase month, to show how demand spreads."""
    return locations.build_monthly_order_heatmap(*_load_marker_tables(spark, data_dir))


def price_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean item price at each exact point, for use as heatmap weights."""
    market = Marketplace.from_folder(spark, data_dir)
    return locations.price_heat(
        market.orders, market.customers, market.geolocation, market.items
    )


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the markers into half-degree grid cells, each with its count and centroid."""
    return clusters.marker_clusters(_load_weighted_markers(spark, data_dir))


def marker_cluster_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write grid clusters for zoom levels 4 to 13, partitioned by zoom level."""
    grid_clusters = clusters.marker_cluster_levels(
        _load_weighted_markers(spark, data_dir)
    )
    return Warehouse(spark, output_dir).store(
        "marker_cluster_levels", grid_clusters, ["zoom"]
    )


def marker_radius_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the markers within an 80-pixel screen radius, for zoom levels 4 to 13."""
    return clusters.cluster_markers_by_radius(_load_weighted_markers(spark, data_dir))


def order_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high order density."""
    return clusters.find_order_hotspots(_load_weighted_markers(spark, data_dir))


def marker_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twenty demand centroids from the marker distribution rather than a fixed grid."""
    return clusters.compute_marker_centroids(_load_weighted_markers(spark, data_dir))


def map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six map layers and return the row count and total weight of each ``layer``."""
    market = Marketplace.from_folder(spark, data_dir)
    markers = checkpoint_dataframe(build_weighted_markers(market))
    layers = build_summary_layers(market, read_boundaries(spark, data_dir), markers)
    layers["marker_points"] = locations.marker_points(
        market.orders, market.customers, market.geolocation
    )
    weights = {
        "customer_state_map": F.col("customer_count"),
        "seller_state_map": F.col("seller_count"),
        "marker_points": F.lit(1),
        "marker_clusters": F.col("marker_count"),
        "order_heat": F.col("order_count"),
        "price_heat": F.col("mean_price"),
    }
    return count_table_rows(
        Warehouse(spark, output_dir).store_all(layers), "layer", weights
    )


def build_summary_layers(
    market: Marketplace, boundaries: DataFrame, markers: DataFrame
) -> dict[str, DataFrame]:
    """Return the five aggregated layers by name, given :func:`build_weighted_markers` output."""
    tables = (market.orders, market.customers, market.geolocation)
    return {
        "customer_state_map": locations.build_customer_state_map(
            boundaries, market.customers
        ),
        "seller_state_map": locations.build_seller_state_map(
            boundaries, market.sellers
        ),
        "marker_clusters": clusters.marker_clusters(markers),
        "order_heat": locations.order_heat(markers),
        "price_heat": locations.price_heat(*tables, market.items),
    }


def build_location_fact(market: Marketplace) -> DataFrame:
    """Join every order in a marketplace to each of its geolocation points and items."""
    return locations.order_location_prices(
        market.orders, market.customers, market.geolocation, market.items
    )


def build_weighted_markers(market: Marketplace) -> DataFrame:
    """Build count-weighted markers for all orders in a marketplace."""
    return locations.counted_markers(
        market.orders, market.customers, market.geolocation
    )


def _load_marker_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    market = Marketplace.from_folder(spark, data_dir)
    return market.orders, market.customers, market.geolocation


def _load_weighted_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_weighted_markers(Marketplace.from_folder(spark, data_dir))
