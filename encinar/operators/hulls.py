"""Areas of convex hulls, from hulls of parts that are merged."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task functions run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parts per group in the second round of merging.
_PARTS = 16


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around points (x, y), anticlockwise.

    Points on an edge are no corners. Points on one line have two corners.
    """
    points = np.unique(points, axis=0).tolist()
    if len(points) < 3:
        return np.array(points).reshape(-1, 2)

    def half(ordered):
        corners = []
        for p in ordered:
            while len(corners) > 1 and ((corners[-1][0] - corners[-2][0]) * (p[1] - corners[-2][1])
                                        <= (corners[-1][1] - corners[-2][1]) * (p[0] - corners[-2][0])):
                corners.pop()
            corners.append(p)
        return corners[:-1]

    return np.array(half(points) + half(points[::-1]))


def polygon_area(corners: np.ndarray) -> float:
    """Area inside a ring of corners; 0 for fewer than three."""
    if len(corners) < 3:
        return 0.0
    x, y = (corners - corners[0]).T
    return abs(float(x @ np.roll(y, -1) - y @ np.roll(x, -1))) / 2


def hull_areas(points: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """``key, area`` of the convex hull of each group's points.

    Each partition keeps only the corners of its own points, and these are
    merged in two rounds, so no task gets all points of a large group. Rows
    with a NULL are left out.
    """
    corners = points.select(F.col(key).cast("string").alias("_key"), F.col(x).cast("double").alias("_x"),
                            F.col(y).cast("double").alias("_y")).dropna()

    def reduce_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("_key"):
                mine = rows[["_x", "_y"]].to_numpy()
                held[name] = convex_hull(np.concatenate([held[name], mine]) if name in held else mine)
        for name, hull in held.items():
            yield pd.DataFrame({"_key": name, "_x": hull[:, 0], "_y": hull[:, 1]})

    schema = "_key string, _x double, _y double"
    part = F.pmod(F.xxhash64("_x", "_y"), F.lit(_PARTS))
    merged = corners.mapInPandas(reduce_parts, schema).repartition("_key", part).mapInPandas(reduce_parts, schema)

    def area(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_key": rows["_key"].iloc[:1], "area": [polygon_area(convex_hull(rows[["_x", "_y"]].to_numpy()))]})

    return merged.groupBy("_key").applyInPandas(area, "_key string, area double").withColumnRenamed("_key", key)
