"""Pairs of points from two tables that lie within a distance of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encinar.functions.geo import EARTH_RADIUS, haversine_m

# Cell side in multiples of the distance: larger cells copy fewer points but compare more.
_CELL_SIDE = 4


def near_pairs(left: DataFrame, right: DataFrame, on: list[str], distance_m: float,
               lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs of rows that agree in ``on`` and lie at most ``distance_m`` apart, with ``distance_m``.

    The result holds ``on`` and the rows as structs ``left`` and ``right``.
    NULL keys match nothing. Points are placed in cubes around the globe, so
    nothing changes at the poles or at 180 degrees. Each left point is copied to the
    cubes within reach, about three on average, and only equal keys in one
    cube are compared.
    """
    side = F.lit(_CELL_SIDE * distance_m)
    # A straight line through the globe is never longer than the way around it; the rest allows for rounding.
    reach = F.lit(distance_m * 1.000001 + 0.001)
    phi, theta = F.radians(lat), F.radians(lon)
    place = {"_x": EARTH_RADIUS * F.cos(phi) * F.cos(theta), "_y": EARTH_RADIUS * F.cos(phi) * F.sin(theta),
             "_z": EARTH_RADIUS * F.sin(phi)}

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.select(*on, F.struct(*table.columns).alias(name), *[v.alias(k) for k, v in place.items()])

    a, b = rows(left, "left"), rows(right, "right")
    for axis in place:
        a = a.withColumn(axis, F.explode(F.sequence(F.floor((F.col(axis) - reach) / side), F.floor((F.col(axis) + reach) / side))))
        b = b.withColumn(axis, F.floor(F.col(axis) / side))
    away = haversine_m(f"left.{lat}", f"left.{lon}", f"right.{lat}", f"right.{lon}")
    pairs = a.join(b, [*on, *place]).withColumn("distance_m", away)
    return pairs.filter(F.col("distance_m") <= distance_m).select(*on, "left", "right", "distance_m")
