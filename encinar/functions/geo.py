"""Geometry as plain columns: projections, distances and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of Spherical Mercator (EPSG:3857), in metres.
MERCATOR_RADIUS = 6378137.0
# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS = 6371008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mercator_x(lon) -> Column:
    return F.lit(MERCATOR_RADIUS) * F.radians(_col(lon))


def mercator_y(lat) -> Column:
    return F.lit(MERCATOR_RADIUS) * F.asinh(F.tan(F.radians(_col(lat))))


def mercator_lon(x) -> Column:
    return F.degrees(_col(x) / F.lit(MERCATOR_RADIUS))


def mercator_lat(y) -> Column:
    return F.degrees(F.atan(F.sinh(_col(y) / F.lit(MERCATOR_RADIUS))))


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS) -> Column:
    """Great-circle distance in metres between two lat/lon points in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def haversine_py(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS) -> float:
    """The same distance in plain Python, for small helpers and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(1.0, h)))


def grid_cell(value, origin: float, step: float) -> Column:
    """Index of the grid cell holding ``value`` for cells of ``step`` starting at ``origin``."""
    return F.floor((_col(value) - F.lit(origin)) / F.lit(step)).cast("long")


def make_point(lon, lat) -> Column:
    """A lon/lat point as ``struct<lon, lat>``; NULL when either coordinate is missing."""
    lo, la = _col(lon), _col(lat)
    return F.when(lo.isNotNull() & la.isNotNull() & ~F.isnan(lo) & ~F.isnan(la),
                  F.struct(lo.cast("double").alias("lon"), la.cast("double").alias("lat")))
