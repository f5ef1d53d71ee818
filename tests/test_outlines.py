"""Point-in-polygon tests against a winding number reference and hand-written cases."""

import json
import re
from collections import Counter, defaultdict

import numpy as np

from stallwise.operators.outlines import locate_points
from stallwise.operators.relational import create_small_table
from stallwise.plans.quality import marker_state_check
from stallwise.plans.sql import render_query
from tests.comparing import assert_rows, rows_of, run_sql


def contains_points(wkt: str, lng: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Return a point-in-polygon mask using winding numbers. Points must not lie on an edge."""
    nested_coords = re.sub(r"([-\d.]+) ([-\d.]+)", r"(\1,\2)", wkt[wkt.index("(") :])
    coordinates = json.loads(nested_coords.replace("(", "[").replace(")", "]"))
    contained = np.zeros(len(lng), bool)
    for polygon in coordinates if wkt.startswith("MULTI") else [coordinates]:
        ring_masks = []
        for ring in polygon:
            rays = [complex(*vertex) - (lng + 1j * lat) for vertex in ring]
            winding_angle = sum(
                np.angle(end * np.conj(start)) for start, end in zip(rays, rays[1:])
            )
            ring_masks.append(np.abs(winding_angle) > np.pi)
        contained |= ring_masks[0] & ~np.any(ring_masks[1:], axis=0)
    return contained


def test_markers_are_counted_by_containing_polygon(spark, supplied_dir):
    query = """SELECT customer_state, order_id, lng, lat FROM markers
                   JOIN typed_orders USING (order_id) JOIN customers USING (customer_id)"""
    markers = rows_of(run_sql(render_query(query), supplied_dir))
    points = np.array(sorted({marker[2:] for marker in markers}))
    state_by_point = {}
    for state, wkt in rows_of(
        run_sql("FROM boundaries ORDER BY sigla DESC", supplied_dir)
    ):
        state_by_point |= dict.fromkeys(
            map(tuple, points[contains_points(wkt, *points.T)].tolist()), state
        )
    groups = defaultdict(Counter)
    for state, order_id, *point in markers:
        groups[state, state_by_point.get(tuple(point))][order_id] += 1
    assert_rows(
        marker_state_check(spark, supplied_dir),
        [(*states, orders.total(), len(orders)) for states, orders in groups.items()],
    )


def test_locate_points_handles_edges_holes_overlaps_and_malformed_wkt(spark):
    wkt_by_state = {
        "B": "MULTIPOLYGON (((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 6 2, 6 6, 2 6, 2 2)),"
        " ((3.5 3.5, 4.5 3.5, 4 4.5, 3.5 3.5)))",
        "C": "polygon((8 0,1.2e1 4,8 8,8 0))\n",
        "A1": "POLYGON ((-99 -99, 99 -99, 99 99, -99 99))",
        "A2": "POLYGON ((-99 -99, 99 -99, 0 x, -99 -99))",
        "A3": "POLYGON EMPTY",
        "A4": None,
    }
    inside = [(1, 1), (0, 0), (4, 8), (2, 3), (6, 6), (4, 4), (1, 2), (8, 4)]
    outside = [(3, 3), (-1, 0), (-1, 4), (9, 8), (12.5, 4), (4, 500)]
    actual = locate_points(
        create_small_table(
            spark,
            [*inside, *outside, (10, 2), (9, 4), (9, 4)],
            "lng double, lat double",
        ),
        create_small_table(
            spark, wkt_by_state.items(), "state string, geometry string"
        ),
    )
    expected = [(*point, "B") for point in inside] + [(10, 2, "C"), (9, 4, "C")]
    assert_rows(
        actual, [(float(lat), float(lng), state) for lng, lat, state in expected]
    )
