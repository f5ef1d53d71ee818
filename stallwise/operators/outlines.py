"""Point-in-polygon lookups against state boundaries, treating longitude and latitude as planar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.geometry import grid_index
from stallwise.operators.locations import select_valid_points
from stallwise.schemas import ZIP_PREFIX
from stallwise.session import checkpoint_dataframe, get_shuffle_partitions

# Each point is joined only to the edges that overlap its latitude band.
BAND_DEGREES = 0.05

# Patterns for normalised well-known text (WKT): upper case, no spaces around commas or parentheses.
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:E[+-]?\d{1,2})?"
_VERTEX_PATTERN = f"{_NUMBER} {_NUMBER}"
_RING_PATTERN = rf"\({_VERTEX_PATTERN}(?:,{_VERTEX_PATTERN}){{3,}}+\)"
_POLYGON_PATTERN = rf"\({_RING_PATTERN}(?:,{_RING_PATTERN})*+\)"
_WKT_PATTERN = rf"\A(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON\({_POLYGON_PATTERN}(?:,{_POLYGON_PATTERN})*+\))\z"


def extract_polygon_edges(boundaries: DataFrame) -> DataFrame:
    """Extract the edges (``a`` to ``b``) of each ``state``, ``part`` and ``ring``.

    Ring 0 is the exterior ring. A geometry is skipped unless it is a WKT polygon or multipolygon
    whose rings are all closed.
    """
    trimmed_wkt = F.trim(
        F.regexp_replace(F.upper(F.col("geometry").cast("string")), r"\s+", " ")
    )
    wkt = F.regexp_replace(trimmed_wkt, " ?([(),]) ?", "$1")
    wkt_body = F.when(
        wkt.rlike(_WKT_PATTERN), F.regexp_replace(wkt, r"\A[A-Z]+\(+|\)+\z", "")
    )

    def parse_vertex(pair: Column) -> Column:
        lng, lat = (
            F.substring_index(pair, " ", index).cast("double") for index in (1, -1)
        )
        return F.struct(lng.alias("lng"), lat.alias("lat"))

    def parse_rings(part: Column) -> Column:
        rings = F.split(part, r"\),\(")
        return F.transform(
            rings, lambda ring: F.transform(F.split(ring, ","), parse_vertex)
        )

    parts = F.transform(F.split(wkt_body, r"\)\),\(\("), parse_rings).alias("parts")
    edge_count = F.size("corners") - 1
    edges = F.arrays_zip(
        F.slice("corners", 1, edge_count), F.slice("corners", 2, edge_count)
    )
    return (
        boundaries.select("state", parts)
        .filter(
            F.forall(F.flatten("parts"), lambda ring: ring[0] == F.element_at(ring, -1))
        )
        .select("state", F.posexplode("parts").alias("part", "rings"))
        .select("state", "part", F.posexplode("rings").alias("ring", "corners"))
        .select("state", "part", "ring", F.inline(edges).alias("a", "b"))
    )


def locate_points(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the ``located_state`` of each distinct ``lat`` and ``lng`` within a state boundary.

    Uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of
    times. Points on an edge, including the edge of a hole, count as within the state. If several
    states match, the first alphabetically is returned.
    """

    def get_band(lat: Column) -> Column:
        return grid_index(F.greatest(F.least(lat, F.lit(90)), F.lit(-90)), BAND_DEGREES)

    lat, lng, a, b = map(F.col, ("lat", "lng", "a", "b"))
    bands = F.explode(F.sequence(get_band(a.lat), get_band(b.lat)))
    edges = checkpoint_dataframe(
        extract_polygon_edges(boundaries).withColumn("band", bands)
    )

    cross_product = (b.lng - a.lng) * (lat - a.lat) - (b.lat - a.lat) * (lng - a.lng)
    crosses = ((a.lat > lat) != (b.lat > lat)) & (
        (cross_product > 0) == (b.lat > a.lat)
    )
    touches = (cross_product == 0) & lng.between(
        F.least(a.lng, b.lng), F.greatest(a.lng, b.lng)
    )
    is_exterior = F.col("ring") == 0
    is_inside = F.col("inside")
    is_on_edge = F.col("on_edge")
    in_part = F.bool_or(is_exterior & (is_inside | is_on_edge))
    in_hole = F.bool_or(~is_exterior & is_inside & ~is_on_edge)
    return (
        points.select("lat", "lng")
        .repartition(get_shuffle_partitions(points.sparkSession), "lat", "lng")
        .distinct()
        .join(edges, get_band(lat) == F.col("band"))
        .filter(lat.between(F.least(a.lat, b.lat), F.greatest(a.lat, b.lat)))
        .groupBy("lat", "lng", "state", "part", "ring")
        .agg(
            (F.count_if(crosses) % 2 == 1).alias("inside"),
            F.bool_or(touches).alias("on_edge"),
        )
        .groupBy("lat", "lng", "state", "part")
        .agg((in_part & ~in_hole).alias("holds"))
        .filter("holds")
        .groupBy("lat", "lng")
        .agg(F.min("state").alias("located_state"))
    )


def check_marker_states(
    orders: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    boundaries: DataFrame,
) -> DataFrame:
    """Count markers and distinct orders per ``customer_state`` and ``located_state``.

    Points and orders are pre-aggregated by zip prefix to avoid generating one row per marker.
    """
    points = select_valid_points(geolocation)
    point_counts = (
        points.join(locate_points(points, boundaries), ["lat", "lng"], "left")
        .groupBy(ZIP_PREFIX, "located_state")
        .agg(F.count("*").alias("points"))
    )
    return (
        orders.groupBy("customer_id")
        .count()
        .join(customers, "customer_id")
        .groupBy("customer_state", ZIP_PREFIX)
        .agg(F.sum("count").alias("orders"))
        .join(point_counts, ZIP_PREFIX)
        .groupBy("customer_state", "located_state")
        .agg(
            F.sum(F.col("orders") * F.col("points")).alias("marker_count"),
            F.sum("orders").alias("order_count"),
        )
    )
