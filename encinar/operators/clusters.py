"""Single-linkage spatial clusters: points chained within a distance of each other.

Points are binned into small lat/lon cells whose size guarantees that any
two points in the same or in adjacent cells (including diagonals) lie within
the linkage distance; a cell is therefore one node of the graph, and points
at the same spot collapse before any pair is formed. Cells are grouped into
square tiles, each with a margin of its neighbours' cells, and linked there,
so only one group per connected part of a tile goes on to the search for
components. A tile holds a bounded number of cells, however many points.

Cells farther apart but within reach are decided in three steps. The
bounding boxes of their positions settle most pairs. For the others, each
cell is cut into ``refine`` x ``refine`` sub-cells. A pair of sub-cells whose
farthest possible points are within the distance links the two cells
outright; a pair whose boxes are out of reach is dropped. Only the remaining,
ambiguous sub-cell pairs compare positions, and those comparisons are split
into buckets of at most ``max_group`` positions per side, so no join group
grows with the density of a spot. Cluster sizes are added up from the cells
before they reach the points.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, LongType, StructField, StructType

from encinar.functions.geo import EARTH_RADIUS, haversine_m
from encinar.operators.graphs import connected_components
from encinar.session import written

_METRES_PER_DEGREE = math.pi * EARTH_RADIUS / 180.0

# Largest number of distinct positions per side in one point comparison group.
MAX_GROUP_POSITIONS = 5_000

# Cells per side of a tile.
TILE_CELLS = 128

# Kinds of rows that a tile gives: a cell with its group, a cell of the margin
# that a group is linked to, and two cells whose points must be compared.
_MEMBER, _LINK, _UNSURE = range(3)


def _cell_key(i, j):
    return (i.cast("long") * F.lit(1 << 32)) + (j.cast("long") + F.lit(1 << 31))


def _box_gap_m(a: str, b: str) -> Column:
    """Lower bound of the distance between two lat/lon boxes ``{a,b}lat0..lat1, lon0..lon1``."""
    gap_lat = F.greatest(F.lit(0.0), F.col(b + "lat0") - F.col(a + "lat1"), F.col(a + "lat0") - F.col(b + "lat1"))
    gap_lon = F.greatest(F.lit(0.0), F.col(b + "lon0") - F.col(a + "lon1"), F.col(a + "lon0") - F.col(b + "lon1"))
    phimax = F.greatest(F.abs(a + "lat0"), F.abs(a + "lat1"), F.abs(b + "lat0"), F.abs(b + "lat1"))
    # Latitude gap, and the longitude gap shrunk by the cosine of the farthest latitude.
    return F.greatest(F.lit(EARTH_RADIUS) * F.radians(gap_lat),
                      F.lit(2 * EARTH_RADIUS) * F.asin(F.cos(F.radians(phimax)) * F.sin(F.radians(gap_lon) / 2)))


def _box_reach_m(a: str, b: str) -> Column:
    """Upper bound of the distance between any point of box ``a`` and any point of box ``b``.

    Centre to centre, plus for each box the meridian-then-parallel path from
    its centre to a corner, which is never shorter than the great circle.
    """
    def centre(p):
        return (F.col(p + "lat0") + F.col(p + "lat1")) / 2, (F.col(p + "lon0") + F.col(p + "lon1")) / 2

    def radius(p):
        return F.lit(EARTH_RADIUS) * F.radians(
            (F.col(p + "lat1") - F.col(p + "lat0")) / 2 + (F.col(p + "lon1") - F.col(p + "lon0")) / 2)

    alat, alon = centre(a)
    blat, blon = centre(b)
    return haversine_m(alat, alon, blat, blon) + radius(a) + radius(b)


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the edges ``a, b`` connect it to."""
    label = np.arange(n)
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    return label


def _link_tile(distance_m: float, rows_up: int):
    """Function that links the cells of one tile with each other and with those of its margin."""
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cell")
        cell, own, k, lat0, lat1, lon0, lon1 = (
            tile[c].to_numpy() for c in ("cell", "own", "k", "lat0", "lat1", "lon0", "lon1"))
        lat, lon = np.radians((lat0 + lat1) / 2), np.radians((lon0 + lon1) / 2)
        radius = EARTH_RADIUS * np.radians((lat1 - lat0) / 2 + (lon1 - lon0) / 2)
        mine = np.flatnonzero(own)
        sure, unsure = [], []
        for up in range(rows_up + 1):
            middle = cell[mine] + (up << 32)
            begin = np.searchsorted(cell, middle - k[mine] if up else middle + 1)
            many = np.searchsorted(cell, middle + k[mine], "right") - begin
            a = np.repeat(mine, many)
            b = np.arange(len(a)) + np.repeat(begin - np.cumsum(many) + many, many)
            near = (np.abs(cell[b] - cell[a] - (up << 32)) <= 1) & (up <= 1)
            h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
            apart, spread = 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1))), radius[a] + radius[b]
            # The margin leaves pairs that rounding could decide to the comparison of points.
            linked = near | (apart + spread <= distance_m - 1e-3)
            sure.append((a[linked], b[linked]))
            open_ = ~linked & (apart - spread <= distance_m + 1e-3)
            unsure.append((a[open_], b[open_]))
        label = _smallest_linked(len(cell), *(np.concatenate(x) for x in zip(*sure)))
        # A group is named after its smallest cell inside the tile.
        none = np.iinfo(np.int64).max
        group = np.full(len(cell), none)
        np.minimum.at(group, label[mine], cell[mine])
        group = group[label]
        beyond = np.flatnonzero(~own & (group != none))
        a, b = (np.concatenate(x) for x in zip(*unsure))
        a, b = a[label[a] != label[b]], b[label[a] != label[b]]

        def rows(kind, cells, others, **more):
            return pa.table({"kind": pa.array(np.full(len(cells), kind, np.int8)), "cell": cells, "other": others,
                             **{c: more.get(c, pa.nulls(len(cells), tile.schema.field(c).type)) for c in ("first", "n")}})

        return pa.concat_tables([
            rows(_MEMBER, cell[mine], group[mine], first=tile["first"].take(mine), n=tile["n"].take(mine)),
            rows(_LINK, cell[beyond], group[beyond]), rows(_UNSURE, cell[a], cell[b])])
    return run


def distance_clusters(points: DataFrame, id_col: str, lat: str, lon: str,
                      distance_m: float, refine: int = 4,
                      max_group: int = MAX_GROUP_POSITIONS) -> DataFrame:
    """``id, cluster_id, cluster_size`` for points linked when within ``distance_m`` (haversine).

    ``cluster_id`` is the smallest id of the cluster. ``id`` must be unique.
    """
    # Adjacent cells span at most two cell sides per axis; keep their diagonal
    # under the distance with a margin for the sphere.
    side = 0.9 * distance_m / (2.0 * math.sqrt(2.0)) / _METRES_PER_DEGREE
    sub_side = side / refine
    reach_lat = math.degrees(distance_m / EARTH_RADIUS)
    pts = points.select(F.col(id_col).alias("id"), F.col(lat).cast("double").alias("lat"),
                        F.col(lon).cast("double").alias("lon"))
    # Sub-cells first; a cell is a block of refine x refine sub-cells.
    si = F.floor((F.col("lat") + 90.0) / sub_side).cast("long")
    sj = F.floor((F.col("lon") + 180.0) / sub_side).cast("long")
    ci, cj = F.floor(si / refine).cast("long"), F.floor(sj / refine).cast("long")
    # The binned points feed the cells, the positions and the final labels;
    # writing them once to the checkpoint folder keeps the upstream from
    # being recomputed for each and cuts the lineage.
    pts = written(pts.withColumn("cell", _cell_key(ci, cj)), "points")
    cells = pts.groupBy("cell").agg(
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"),
        F.min("lon").alias("lon0"), F.max("lon").alias("lon1"),
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Longitude reach grows with latitude; bound it by the cell's farthest latitude.
    phi = F.least(F.lit(89.999), F.greatest(F.abs("lat0"), F.abs("lat1")) + F.lit(reach_lat + side))
    dlon = F.degrees(2 * F.asin(F.least(F.lit(1.0), F.lit(math.sin(distance_m / (2 * EARTH_RADIUS)))
                                         / F.cos(F.radians(phi)))))
    k_lat = int(math.floor(reach_lat / side)) + 1
    cells = cells.withColumns({"k": (F.floor(dlon / side) + 1).cast("long"), "ci": F.shiftright("cell", 32),
                               "cj": F.col("cell").bitwiseAND((1 << 32) - 1) - (1 << 31)})

    def tile_of(c):
        return F.floor(c / TILE_CELLS).cast("long")

    # Each cell goes to its own tile and to those below and beside it that it is in reach of.
    placed = cells.withColumn("ti", F.explode(F.sequence(tile_of(F.col("ci") - k_lat), tile_of(F.col("ci"))))) \
                  .withColumn("tj", F.explode(F.sequence(tile_of(F.col("cj") - F.col("k")), tile_of(F.col("cj") + F.col("k")))))
    placed = placed.select(_cell_key(F.col("ti"), F.col("tj")).alias("tile"), "cell", "k", "lat0", "lat1", "lon0", "lon1", "first", "n",
                           ((F.col("ti") == tile_of(F.col("ci"))) & (F.col("tj") == tile_of(F.col("cj")))).alias("own"))
    schema = StructType([StructField("kind", ByteType()), StructField("cell", LongType()), StructField("other", LongType()),
                         StructField("first", cells.schema["first"].dataType), StructField("n", LongType())])
    tiles = written(placed.groupBy("tile").applyInArrow(_link_tile(distance_m, k_lat), schema), "tiles")
    groups = tiles.filter(F.col("kind") == _MEMBER).select("cell", F.col("other").alias("group"), "first", "n")
    other = groups.select(F.col("cell").alias("ncell"), F.col("group").alias("ngroup"))
    across = tiles.filter(F.col("kind") == _LINK).select(F.col("cell").alias("ncell"), F.col("other").alias("group")) \
                  .join(other, "ncell").select("group", "ngroup")
    maybe = tiles.filter(F.col("kind") == _UNSURE).select("cell", F.col("other").alias("ncell"))

    # Sub-cell boxes of distinct positions decide most of the pairs left without points.
    asked = maybe.select("cell").unionByName(maybe.select(F.col("ncell").alias("cell"))).distinct()
    spots = written(pts.join(asked, "cell", "left_semi").select("cell", _cell_key(si, sj).alias("sub"), "lat", "lon").distinct(), "spots")
    subs = spots.groupBy("cell", "sub").agg(
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"),
        F.min("lon").alias("lon0"), F.max("lon").alias("lon1"), F.count(F.lit(1)).alias("n"))
    sa = subs.select("cell", F.col("sub").alias("asub"), *[F.col(c).alias("a" + c) for c in
                     ("lat0", "lat1", "lon0", "lon1", "n")])
    sb = subs.select(F.col("cell").alias("ncell"), F.col("sub").alias("bsub"),
                     *[F.col(c).alias("b" + c) for c in ("lat0", "lat1", "lon0", "lon1", "n")])
    sp = maybe.join(sa.hint("merge"), "cell").join(sb.hint("merge"), "ncell")
    # A small margin keeps rounding from calling a pair linked that the point test would not.
    linked = sp.filter(_box_reach_m("a", "b") <= F.lit(distance_m - 1e-3))
    by_box = linked.select(F.col("cell").alias("src"), F.col("ncell").alias("dst")).distinct()
    amb = sp.filter((_box_reach_m("a", "b") > F.lit(distance_m - 1e-3)) &
                    (_box_gap_m("a", "b") <= F.lit(distance_m)))
    done = by_box.select(F.col("src").alias("cell"), F.col("dst").alias("ncell"))
    amb = amb.join(done.hint("merge"), ["cell", "ncell"], "left_anti")
    amb = amb.select("cell", "asub", "ncell", "bsub",
                     F.ceil(F.col("an") / F.lit(max_group)).cast("long").alias("nba"),
                     F.ceil(F.col("bn") / F.lit(max_group)).cast("long").alias("nbb")).checkpoint(eager=True)
    zero = F.lit(0).cast("long")
    a = (spots.select("cell", F.col("sub").alias("asub"), F.col("lat").alias("alat"), F.col("lon").alias("alon"))
              .join(amb.hint("merge"), ["cell", "asub"])
              .withColumn("ba", F.pmod(F.xxhash64("alat", "alon"), F.col("nba")))
              .withColumn("bb", F.explode(F.sequence(zero, F.col("nbb") - 1))))
    b = (spots.select(F.col("cell").alias("ncell"), F.col("sub").alias("bsub"),
                      F.col("lat").alias("blat"), F.col("lon").alias("blon"))
              .join(amb.hint("merge"), ["ncell", "bsub"])
              .withColumn("bb", F.pmod(F.xxhash64("blat", "blon"), F.col("nbb")))
              .withColumn("ba", F.explode(F.sequence(zero, F.col("nba") - 1))))
    keys = ["cell", "asub", "ncell", "bsub", "ba", "bb"]
    checked = (a.select(*keys, "alat", "alon").join(b.select(*keys, "blat", "blon").hint("merge"), keys)
                .filter(haversine_m("alat", "alon", "blat", "blon") <= F.lit(distance_m))
                .select(F.col("cell").alias("src"), F.col("ncell").alias("dst")).distinct())
    pairs = by_box.unionByName(checked).select(F.col("src").alias("cell"), F.col("dst").alias("ncell"))
    close = pairs.join(groups.select("cell", "group"), "cell").join(other, "ncell").select("group", "ngroup")
    joined = connected_components(across.unionByName(close), "group", "ngroup")
    sums = groups.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    named = written(sums.join(joined, sums["group"] == joined["node"], "left")
                        .select("group", F.coalesce("component", "group").alias("component"), "first", "n"), "groups")
    sizes = named.groupBy("component").agg(F.min("first").alias("cluster_id"), F.sum("n").alias("cluster_size"))
    named = named.select("group", "component").join(sizes, "component").select("group", "cluster_id", "cluster_size")
    named = groups.select("cell", "group").join(named, "group").select("cell", "cluster_id", "cluster_size")
    return pts.join(named, "cell").select("id", "cluster_id", "cluster_size")
