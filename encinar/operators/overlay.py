"""Areas that two polygon layers share, from horizontal strips of both."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encinar.operators.spatial import polygon_edges

# The task functions run in Python workers; ship them by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs of edges, or of edges and slabs, that are held in memory at once.
_PAIRS = 2_000_000


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, the numbers from ``first[i]`` up to ``last[i]``: the i of each, and the number."""
    count = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def _crossing_heights(x1, y1, x2, y2, low: float, high: float) -> np.ndarray:
    """Heights between ``low`` and ``high`` at which two edges cross."""
    slope = (x2 - x1) / (y2 - y1)
    a, b = x1 + (np.maximum(y1, low) - y1) * slope, x1 + (np.minimum(y2, high) - y1) * slope
    left, right = np.minimum(a, b), np.maximum(a, b)
    order = np.argsort(left, kind="stable")
    x1, y1, x2, y2 = x1[order], y1[order], x2[order], y2[order]
    # Only edges whose x ranges meet can cross.
    after, until = np.arange(len(order)) + 1, np.searchsorted(left[order], right[order], side="right")
    blocks = np.cumsum(np.maximum(until - after, 0)) // _PAIRS
    heights = []
    for block in np.unique(blocks):
        mine = np.flatnonzero(blocks == block)
        i, j = _expand(after[mine], until[mine])
        i = mine[i]
        dx, dy, ex, ey = x2[i] - x1[i], y2[i] - y1[i], x2[j] - x1[j], y2[j] - y1[j]
        turn = dx * ey - dy * ex
        i, j, dx, dy, ex, ey, turn = (v[turn != 0] for v in (i, j, dx, dy, ex, ey, turn))
        gx, gy = x1[j] - x1[i], y1[j] - y1[i]
        along, other = (gx * ey - gy * ex) / turn, (gx * dy - gy * dx) / turn
        meet = (along >= 0) & (along <= 1) & (other >= 0) & (other <= 1)
        heights.append((y1[i] + along * dy)[meet])
    heights = np.concatenate(heights) if heights else np.empty(0)
    return heights[(heights > low) & (heights < high)]


def strip_areas(feature: np.ndarray, is_zone: np.ndarray, ends: np.ndarray, low: float, high: float) -> np.ndarray:
    """Area and covered area of each feature between two heights, as rows of two values.

    ``feature`` numbers the features from 0, ``is_zone`` tells zones from
    covers, and ``ends`` holds each edge's x1, y1, x2, y2. The strip is cut
    into slabs at all corners and crossings. No edges cross within a slab, so
    a slab's parts are trapezoids and their widths at half height are exact.
    """
    x1, y1, x2, y2 = np.where((ends[:, 1] < ends[:, 3])[:, None], ends, ends[:, [2, 3, 0, 1]]).T
    cuts = np.unique(np.concatenate([np.clip(y1, low, high), np.clip(y2, low, high),
                                     _crossing_heights(x1, y1, x2, y2, low, high)]))
    height, middle = np.diff(cuts), (cuts[:-1] + cuts[1:]) / 2
    first, last = np.searchsorted(middle, y1), np.searchsorted(middle, y2)
    areas = np.zeros((feature.max() + 1, 2))
    step = max(1, _PAIRS // len(feature))
    for start in range(0, len(middle), step):
        edge, slab = _expand(np.clip(first, start, start + step), np.clip(last, start, start + step))
        if not len(edge):
            continue
        x = x1[edge] + (middle[slab] - y1[edge]) * (x2[edge] - x1[edge]) / (y2[edge] - y1[edge])
        order = np.lexsort((x, slab))
        edge, slab, x = edge[order], slab[order], x[order]
        # From left to right, a feature's edges lead into it and out of it in turn.
        own = np.lexsort((np.arange(len(x)), feature[edge], slab))
        new = np.ones(len(x), bool)
        new[1:] = (np.diff(slab[own]) != 0) | (np.diff(feature[edge][own]) != 0)
        place = np.arange(len(x)) - np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
        enters = np.empty(len(x), np.int64)
        enters[own] = 1 - 2 * (place % 2)
        zone = is_zone[edge]
        covers = np.cumsum(np.where(zone, 0, enters))
        width = np.where(covers[:-1] > 0, np.diff(x), 0.0)
        covered_left = np.concatenate([[0.0], np.cumsum(width)])
        weight = -enters * height[slab]
        for column, reach in enumerate((x, covered_left)):
            areas[:, column] += np.bincount(feature[edge][zone], (weight * reach)[zone], len(areas))
    return areas


def covered_areas(zones: DataFrame, cover: DataFrame, id_col: str = "feature_id", geometry: str = "geometry",
                  strip_height: float = 2.0) -> DataFrame:
    """``feature_id, area, covered``: each zone's area, and how much of it lies in features of ``cover``.

    Both layers hold multipolygons in one equal-area plane; areas and
    ``strip_height`` are in its unit. The even-odd rule holds over all rings
    of a feature. Ground under several covers counts once, and a repeated
    feature id is one feature. Zones without edges have no row.

    A task gets the edges within one strip, so the finer the layers, the lower
    the strips should be.
    """
    edges = (polygon_edges(zones, id_col, geometry).withColumn("zone", F.lit(True))
             .unionByName(polygon_edges(cover, id_col, geometry).withColumn("zone", F.lit(False))))

    def strip(y):
        return F.floor(y / F.lit(strip_height)).cast("long")

    strips = edges.withColumn("strip", F.explode(F.sequence(strip(F.least("y1", "y2")), strip(F.greatest("y1", "y2")))))

    def measure(rows: pd.DataFrame) -> pd.DataFrame:
        low = rows["strip"].iloc[0] * strip_height
        features = rows.groupby(["zone", "fid"], sort=False)
        areas = strip_areas(features.ngroup().to_numpy(), rows["zone"].to_numpy(),
                            rows[["x1", "y1", "x2", "y2"]].to_numpy(), low, low + strip_height)
        keys = rows[["zone", "fid"]].drop_duplicates()
        found = pd.DataFrame({"fid": keys["fid"].to_numpy(), "area": areas[:, 0], "covered": areas[:, 1]})
        return found[keys["zone"].to_numpy()]

    parts = strips.groupBy("strip").applyInPandas(measure, "fid long, area double, covered double")
    sums = parts.groupBy(F.col("fid").alias(id_col)).agg(F.sum("area").alias("area"), F.sum("covered").alias("covered"))
    # Rounding must not make a part larger than the whole.
    return sums.withColumn("covered", F.greatest(F.lit(0.0), F.least("area", "covered")))
