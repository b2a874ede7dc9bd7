"""Nearest-neighbour lookup between two point tables by haversine distance.

Queries are searched level by level over square lat/lon cells: at each level
a query point meets the targets of the 3x3 block of cells around it, inside
grouped pandas tasks (targets are copied into the nine blocks they belong
to). A point is resolved once its best distance is shorter than the distance
to the edge of the searched block, which no unseen target can beat; the
others move to the next level, whose cells are four times as large. Ties go
to the lowest target id.

Inside a task the targets of a cell are halved again and again by position,
and a query only visits halves that can hold a nearer target, so the work
grows with the queries and not with queries times targets. Targets are also
found across the 180th meridian.

A cell holding more queries or targets than one group should take is split
on both sides: its queries are hashed into ``qb`` buckets and its targets
into ``tb`` buckets, every (query bucket, target bucket) pair is one group,
and the ``tb`` partial answers of a query are merged by a minimum over
``(distance, id)``. No cell or bucket pair holds more than about
``max_queries`` queries and ``max_targets`` targets, however dense a cell is.

Cells are not one pandas call each: they are hashed into a number of
groups that grows with the rows, about ``rows_per_group`` rows per call,
and each call loops over its cells. Cells holding only target copies cost
nothing beyond their transfer.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StructField,
                               StructType)

from encinar.functions.geo import EARTH_RADIUS
from encinar.operators.joins import bounded_broadcast
from encinar.session import checkpoint_root, written

# The task functions below run in Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT = StructType([
    StructField("_qid", LongType()),
    StructField("_tb", LongType()),
    StructField("ID", LongType()),
    StructField("distance_m", DoubleType()),
    StructField("_safe_m", DoubleType()),
    StructField("_covers", BooleanType()),
])

# Query rows times target rows compared at once inside a task.
_CHUNK = 2_000_000

# Targets that are compared with a query one by one.
_LEAF = 32

# Largest number of queries and of targets placed in one group.
MAX_GROUP_QUERIES = 200_000
MAX_GROUP_TARGETS = 200_000
# Rows (queries and target copies) aimed at one pandas call, which holds many cells.
ROWS_PER_CALL = 200_000


def _haversine_np(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp = p2 - p1
    dl = np.radians(lon2) - np.radians(lon1)
    h = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(1.0, h)))


def _on_sphere(lat, lon):
    """Points of the unit sphere; chords between them grow with the distance."""
    p, q = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)])


def _halved(points, members):
    """Members split at the median of their widest axis until few are left."""
    if len(members) <= _LEAF:
        return np.sort(members)
    axis = int(np.ptp(points[members], axis=0).argmax())
    along, half = points[members, axis], len(members) // 2
    order = np.argpartition(along, half)
    return (axis, along[order[half]], _halved(points, members[order[:half]]), _halved(points, members[order[half:]]))


def _nearest(q_lat, q_lon, t_lat, t_lon):
    """Distance and index of each query's nearest target; the lowest index among ties."""
    q, t = _on_sphere(q_lat, q_lon), _on_sphere(t_lat, t_lon)
    best, which = np.full(len(q), np.inf), np.full(len(q), len(t))

    def visit(node, asked):
        if not len(asked):
            return
        if isinstance(node, tuple):
            axis, edge, low, high = node
            gap = q[asked, axis] - edge
            below = gap < 0
            visit(low, asked[below])
            visit(high, asked[~below])
            # The margin covers rounding, so that ties beyond the edge are seen too.
            reach = 2 * np.sin(np.minimum(best[asked] / (2 * EARTH_RADIUS), np.pi / 2)) + 1e-9
            across = np.abs(gap) <= reach
            visit(high, asked[below & across])
            visit(low, asked[~below & across])
            return
        for part in np.array_split(asked, len(asked) * len(node) // _CHUNK + 1):
            d = _haversine_np(q_lat[part, None], q_lon[part, None], t_lat[None, node], t_lon[None, node])
            k = d.argmin(axis=1)
            d, k = d[np.arange(len(k)), k], node[k]
            nearer = (d < best[part]) | ((d == best[part]) & (k < which[part]))
            best[part[nearer]], which[part[nearer]] = d[nearer], k[nearer]

    visit(_halved(t, np.arange(len(t))), np.arange(len(q)))
    return best, which


def _search_cell(ci: int, cj: int, side: float, queries: pd.DataFrame,
                 targets: pd.DataFrame | None) -> tuple:
    """Best target of each query of one cell (or bucket pair), and its safe distance.

    Returns arrays: query id, target bucket count, best id, found, distance,
    safe distance, whether the block covers the globe.
    """
    q_lat = queries["qlat"].to_numpy(float)
    q_lon = queries["qlon"].to_numpy(float)
    n = len(queries)
    best_d = np.full(n, np.inf)
    best_id = np.full(n, -1, dtype=np.int64)
    has = np.zeros(n, dtype=bool)
    if targets is not None and not targets.empty:
        order = np.argsort(targets["tid"].to_numpy(np.int64), kind="stable")
        t_lat = targets["tlat"].to_numpy(float)[order]
        t_lon = targets["tlon"].to_numpy(float)[order]
        t_id = targets["tid"].to_numpy(np.int64)[order]
        best_d, which = _nearest(q_lat, q_lon, t_lat, t_lon)
        best_id, has = t_id[which], np.ones(n, dtype=bool)
    # Distance from each query to the edge of its 3x3 block of cells.
    lat_lo, lat_hi = (ci - 1) * side - 90.0, (ci + 2) * side - 90.0
    lon_lo, lon_hi = (cj - 1) * side - 180.0, (cj + 2) * side - 180.0
    gap_lat = np.minimum(q_lat - lat_lo, lat_hi - q_lat)
    gap_lon = np.minimum(q_lon - lon_lo, lon_hi - q_lon)
    phimax = np.minimum(89.999999, np.maximum(np.abs(lat_lo), np.abs(lat_hi)))
    safe_lat = EARTH_RADIUS * np.radians(np.maximum(gap_lat, 0))
    safe_lon = 2 * EARTH_RADIUS * np.arcsin(
        np.minimum(1.0, math.cos(math.radians(phimax)) * np.sin(np.radians(np.maximum(gap_lon, 0)) / 2)))
    covers_globe = bool(lat_lo <= -90.0 and lat_hi >= 90.0 and lon_lo <= -180.0 and lon_hi >= 180.0)
    return (queries["_qid"].to_numpy(np.int64), queries["_tb"].to_numpy(np.int64), best_id, has,
            np.where(has, best_d, np.nan), np.minimum(safe_lat, safe_lon), np.full(n, covers_globe))


_CELL = ["ci", "cj", "qs", "ts"]


def _search(side: float):
    def run(queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if queries.empty:
            return pd.DataFrame({"_qid": pd.Series(dtype="int64"), "_tb": pd.Series(dtype="int64"),
                                 "ID": pd.Series(dtype="Int64"), "distance_m": pd.Series(dtype="float64"),
                                 "_safe_m": pd.Series(dtype="float64"), "_covers": pd.Series(dtype="bool")})
        by_cell = dict(iter(targets.groupby(_CELL, sort=False))) if not targets.empty else {}
        parts = [_search_cell(int(k[0]), int(k[1]), side, g, by_cell.get(k))
                 for k, g in queries.groupby(_CELL, sort=False)]
        qid, tb, best_id, has, dist, safe, covers = (np.concatenate(a) for a in zip(*parts))
        return pd.DataFrame({
            "_qid": qid, "_tb": tb,
            "ID": pd.Series(np.where(has, best_id, 0), dtype="Int64").where(has),
            "distance_m": dist, "_safe_m": safe, "_covers": covers,
        })
    return run


def _bucket_counts(cells: DataFrame, spread: DataFrame, max_queries: int,
                   max_targets: int) -> DataFrame:
    """``ci, cj, qb, tb`` for the cells too large for one group; others are left out.

    Both counts are partial aggregates, and the table has at most one row
    per ``max_queries`` queries or ``max_targets`` target copies.
    """
    qn = cells.groupBy("ci", "cj").agg(F.count(F.lit(1)).alias("_nq"))
    tn = spread.groupBy("ci", "cj").agg(F.count(F.lit(1)).alias("_nt"))
    sizes = qn.join(tn, ["ci", "cj"], "left").fillna(0, ["_nt"])
    heavy = sizes.filter((F.col("_nq") > max_queries) | (F.col("_nt") > max_targets))
    return heavy.select(
        "ci", "cj",
        F.greatest(F.lit(1), F.ceil(F.col("_nq") / F.lit(max_queries))).cast("long").alias("qb"),
        F.greatest(F.lit(1), F.ceil(F.col("_nt") / F.lit(max_targets))).cast("long").alias("tb"))


def nearest_points(queries: DataFrame, q_lat: str, q_lon: str, targets: DataFrame,
                   t_id: str, t_lat: str, t_lon: str, start_side: float = 0.01,
                   growth: int = 4, max_queries: int = MAX_GROUP_QUERIES,
                   max_targets: int = MAX_GROUP_TARGETS,
                   rows_per_group: int = ROWS_PER_CALL) -> DataFrame:
    """Each query row with the ``ID`` and ``distance_m`` of its nearest target.

    Query rows keep their columns and their count (repeats included); a row
    with a NULL coordinate, or with no targets at all, gets NULLs.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    q = queries.withColumn("_qid", F.monotonically_increasing_id()).checkpoint(eager=True)

    def located(lat, lon):
        both = F.col(lat).cast("double") + F.col(lon).cast("double")
        return both.isNotNull() & ~F.isnan(both)

    def turned(lon):
        lon = F.col(lon).cast("double")
        return F.when(F.abs(lon) <= 180, lon).otherwise(F.pmod(lon + 180, F.lit(360.0)) - 180)

    pending = q.filter(located(q_lat, q_lon)).select("_qid", F.col(q_lat).alias("qlat"), turned(q_lon).alias("qlon"))
    # Of targets at one spot only the lowest id can be an answer.
    t = written(targets.filter(located(t_lat, t_lon)).groupBy(F.col(t_lat).alias("tlat"), turned(t_lon).alias("tlon"))
                .agg(F.min(F.col(t_id).cast("long")).alias("tid")), "targets")
    n_pending = pending.count()
    n_targets = t.count()
    min_groups = max(1, spark.sparkContext.defaultParallelism) * 4
    found = None
    side = start_side
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1)])
    one = F.lit(1).cast("long")
    while True:
        cells = (pending.withColumn("ci", F.floor((F.col("qlat") + 90.0) / side).cast("long"))
                        .withColumn("cj", F.floor((F.col("qlon") + 180.0) / side).cast("long")))
        # Targets near the 180th meridian also stand beyond its other side.
        around = (t.withColumn("_turn", F.explode(F.array(F.lit(-360.0), F.lit(0.0), F.lit(360.0))))
                   .withColumn("tlon", F.col("tlon") + F.col("_turn")).drop("_turn")
                   .filter(F.abs("tlon") <= 180 + 2 * side))
        spread = (around.withColumn("_o", F.explode(offsets))
                   .withColumn("ci", F.floor((F.col("tlat") + 90.0) / side).cast("long") + F.col("_o.a"))
                   .withColumn("cj", F.floor((F.col("tlon") + 180.0) / side).cast("long") + F.col("_o.b"))
                   .drop("_o"))
        heavy = bounded_broadcast(_bucket_counts(cells, spread, max_queries, max_targets))
        qcells = cells.join(heavy, ["ci", "cj"], "left")
        qb, tb = F.coalesce("qb", one), F.coalesce("tb", one)
        qcells = (qcells.withColumn("_tb", tb)
                        .withColumn("qs", F.pmod(F.xxhash64("_qid"), qb))
                        .withColumn("ts", F.explode(F.sequence(F.lit(0).cast("long"), tb - 1)))
                        .drop("qb", "tb"))
        tcells = spread.join(heavy, ["ci", "cj"], "left")
        tcells = (tcells.withColumn("ts", F.pmod(F.xxhash64("tid"), tb))
                        .withColumn("qs", F.explode(F.sequence(F.lit(0).cast("long"), qb - 1)))
                        .drop("qb", "tb"))
        # Many cells share one pandas call; the number of calls grows with the
        # rows so that a call holds about ``rows_per_group`` rows.
        n_groups = max(min_groups, -(-(n_pending + 9 * n_targets) // rows_per_group))
        group = F.pmod(F.xxhash64(*_CELL), F.lit(n_groups))
        part = (qcells.withColumn("_g", group).groupBy("_g")
                      .cogroup(tcells.withColumn("_g", group).groupBy("_g"))
                      .applyInPandas(_search(side), _RESULT))
        # A query split over several target buckets keeps its best partial answer.
        single = part.filter(F.col("_tb") == 1).drop("_tb")
        best = F.min(F.when(F.col("distance_m").isNotNull(), F.struct("distance_m", "ID")))
        merged = (part.filter(F.col("_tb") > 1).groupBy("_qid")
                      .agg(best.alias("_b"), F.min("_safe_m").alias("_safe_m"),
                           F.max("_covers").alias("_covers"))
                      .select("_qid", F.col("_b.ID").alias("ID"), F.col("_b.distance_m").alias("distance_m"),
                              "_safe_m", "_covers"))
        res = single.unionByName(merged)
        resolved = F.col("_covers") | (F.col("distance_m").isNotNull() & (F.col("distance_m") < F.col("_safe_m")))
        res = res.select("_qid", "ID", "distance_m", resolved.alias("_resolved")).checkpoint(eager=True)
        done = res.filter("_resolved").select("_qid", "ID", "distance_m")
        found = done if found is None else found.unionByName(done)
        left = res.filter(~F.col("_resolved")).select("_qid")
        n_pending = left.count()
        if n_pending == 0 or side >= 360.0:
            break
        pending = pending.join(left.hint("merge"), "_qid", "left_semi").checkpoint(eager=True)
        side = min(360.0, side * growth)
    return q.join(found.hint("merge"), "_qid", "left").drop("_qid")
