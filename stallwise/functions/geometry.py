"""Convert geographic coordinates to grid cells and pixel coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_PIXELS = 256
# The latitude limit that makes the Web Mercator projection square.
_MERCATOR_MAX_LATITUDE = 85.0511287798


def grid_index(degrees: Column, cell_size: Column | float) -> Column:
    """Return the grid cell index along one axis, rounding down: -0.1 falls in cell -1."""
    return F.floor(degrees / cell_size)


def pixel_x(lng: Column, zoom: Column) -> Column:
    """Project a longitude to a Web Mercator pixel x coordinate."""
    return F.floor((lng / 360 + 0.5) * _map_size_pixels(zoom))


def pixel_y(lat: Column, zoom: Column) -> Column:
    """Project a latitude to a Web Mercator pixel y coordinate, clamping the poles to the edges."""
    clamped_lat = F.greatest(
        F.least(lat, F.lit(_MERCATOR_MAX_LATITUDE)), F.lit(-_MERCATOR_MAX_LATITUDE)
    )
    sin_lat = F.sin(F.radians(clamped_lat))
    return F.floor((0.5 - F.atanh(sin_lat) / (2 * math.pi)) * _map_size_pixels(zoom))


def _map_size_pixels(zoom: Column) -> Column:
    return F.pow(F.lit(2.0), zoom) * TILE_PIXELS
