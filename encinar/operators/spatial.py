"""Spatial operators on plain columns: point-in-polygon, grid lookups, bounds, reprojection.

Layers hold multipolygons as ``array<array<array<array<double>>>>`` in a
projected system (Spherical Mercator metres); points arrive as lon/lat
degrees and are projected on the fly.

Point-in-polygon works without shuffling the points. The plane is cut into
square cells, and each cell keeps the polygon edges that touch it. A point
looks up its cell through a broadcast join and counts, per feature, the edges
that a ray to its right crosses (even-odd rule: holes and second parts come
for free). What the ray would cross beyond the cell is the same for all points
at one height, so the cell keeps it as upright edges in the far distance. A
cell inside one polygon thus has a single edge to test, however detailed the
borders are. The index is built from the layer, whose size the join checks
before broadcasting; the points are only read once, in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encinar.functions.geo import (grid_cell, haversine_m, mercator_lat, mercator_lon,
                                   mercator_x, mercator_y)
from encinar.operators.joins import bounded_broadcast

DEFAULT_CELL_SIZE = 2000.0
# Where a cell's far edges stand: to the right of every point.
_FAR_X = 1e12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def polygon_edges(layer: DataFrame, id_col: str = "feature_id", geometry: str = "geometry",
                  attrs: list[str] | None = None) -> DataFrame:
    """One row per non-horizontal ring edge: ``fid, x1, y1, x2, y2`` plus ``attrs``.

    Rings that are not closed are closed first.
    """
    attrs = attrs or []
    rings = layer.select(F.col(id_col).alias("fid"), *attrs,
                         F.explode(F.flatten(F.col(geometry))).alias("ring"))
    closed = F.when(F.col("ring")[0] == F.element_at("ring", -1), F.col("ring")) \
              .otherwise(F.concat(F.col("ring"), F.array(F.col("ring")[0])))
    rings = rings.withColumn("ring", closed).withColumn("_n", F.size("ring"))
    pairs = F.arrays_zip(F.slice("ring", 1, F.col("_n") - 1).alias("a"),
                         F.slice("ring", 2, F.col("_n") - 1).alias("b"))
    edges = rings.filter(F.col("_n") >= 4).select("fid", *attrs, F.explode(pairs).alias("e"))
    edges = edges.select("fid", *attrs,
                         F.col("e.a")[0].alias("x1"), F.col("e.a")[1].alias("y1"),
                         F.col("e.b")[0].alias("x2"), F.col("e.b")[1].alias("y2"))
    return edges.filter(F.col("y1") != F.col("y2"))


def _cell_number(value: Column, size: float) -> Column:
    """Row or column of cells that holds a coordinate; NULL for absurdly large ones."""
    return F.floor(value / F.lit(size)).try_cast("int")


def _far_edges(fid: Column, ends: Column, attrs: list[str]) -> Column:
    """Upright edges that cross a ray wherever an odd number of the far edges does.

    ``ends`` lists the lowest and highest y of every far edge. A value that
    occurs an even number of times changes nothing; between the others, in
    pairs, the number of edges is odd.
    """
    turns = F.array_sort(F.filter(F.array_distinct(ends), lambda y: F.size(F.filter(ends, lambda e: e == y)) % 2 == 1))
    upward = F.filter(turns, lambda y, i: i % 2 == 0)
    downward = F.filter(turns, lambda y, i: i % 2 == 1)
    return F.zip_with(upward, downward, lambda a, b: F.struct(
        fid.alias("fid"), F.lit(_FAR_X).alias("x1"), a.alias("y1"), F.lit(_FAR_X).alias("x2"), b.alias("y2"),
        *[F.col(c).alias(c) for c in attrs]))


def edge_cells(edges: DataFrame, size: float = DEFAULT_CELL_SIZE, attrs: list[str] | None = None) -> DataFrame:
    """Index edges by square cell: ``row, column, edges array<struct>``; cells outside all features have no row."""
    attrs = attrs or []
    y_low, y_high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.withColumn("row", F.explode(F.sequence(_cell_number(y_low, size), _cell_number(y_high, size))))
    bottom, top = F.col("row") * F.lit(size), (F.col("row") + 1) * F.lit(size)

    def x_at(y: Column) -> Column:
        return F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))

    # The part of the edge within the row, with a metre to spare for rounding.
    a, b = x_at(F.greatest(y_low, bottom)), x_at(F.least(y_high, top))
    rows = rows.withColumns({"_first": _cell_number(F.least(a, b) - 1, size), "_last": _cell_number(F.greatest(a, b) + 1, size)})
    # A feature matters from its leftmost edge in the row on; left of that, its edges cancel out.
    rows = rows.withColumn("_start", F.min("_first").over(Window.partitionBy("row", "fid")))
    cells = rows.withColumn("column", F.explode(F.sequence("_start", "_last")))
    near = F.col("column") >= F.col("_first")
    edge = F.struct("fid", "x1", "y1", "x2", "y2", *attrs)
    # Ends outside the row are all alike there, so that equal ones cancel out.
    ends = F.array(F.when(y_low < bottom, bottom - size).otherwise(y_low), F.when(y_high > top, top + size).otherwise(y_high))
    features = cells.groupBy("row", "fid", "column", *attrs).agg(
        F.collect_list(F.when(near, edge)).alias("_near"), F.flatten(F.collect_list(F.when(~near, ends))).alias("_ends"))
    features = features.select("row", "column", F.concat("_near", _far_edges(F.col("fid"), F.col("_ends"), attrs)).alias("_own"))
    return features.filter(F.size("_own") > 0).groupBy("row", "column").agg(F.flatten(F.collect_list("_own")).alias("edges"))


def _crossings(x: Column, y: Column, edges: Column) -> Column:
    """Edges crossed by the ray from (x, y) towards increasing x (half-open in y)."""
    return F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & (
        x < e["x1"] + F.try_divide((y - e["y1"]) * (e["x2"] - e["x1"]), e["y2"] - e["y1"])))


def _odd_lowest(keys: Column) -> Column:
    """Lowest (fid, attributes) struct whose fid occurs an odd number of times in ``keys``."""
    return F.array_min(F.filter(F.array_distinct(keys),
                                lambda k: F.size(F.filter(keys, lambda g: g["fid"] == k["fid"])) % 2 == 1))


def polygon_index(layer: DataFrame, id_col: str = "feature_id", attrs: list[str] | None = None,
                  cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """The cell table of a layer (``_row, _column, _edges``), materialised once and size-checked.

    Several point tables located against the same layer can share it, so the
    layer is indexed once per job.
    """
    attrs = attrs or []
    cells = edge_cells(polygon_edges(layer, id_col, attrs=attrs), cell_size, attrs)
    return bounded_broadcast(cells.select(F.col("row").alias("_row"), F.col("column").alias("_column"),
                                          F.col("edges").alias("_edges")), weight=F.size("_edges"))


def locate_points(points: DataFrame, layer: DataFrame | None, lon: str, lat: str,
                  id_col: str = "feature_id", attrs: list[str] | None = None,
                  out_id: str = "feature_id", out_attrs: dict[str, str] | None = None,
                  cell_size: float = DEFAULT_CELL_SIZE,
                  index: DataFrame | None = None) -> DataFrame:
    """Add the id (and attributes) of the layer feature containing each lon/lat point.

    Points are projected to Spherical Mercator. Where features overlap the
    lowest id wins. A NULL coordinate, or a point inside no feature, gives
    NULL. The row count never changes. ``index`` is a ``polygon_index`` of
    the layer built with the same ``attrs`` and ``cell_size``; without it
    the layer is indexed here.
    """
    attrs = attrs or []
    out_attrs = out_attrs or {a: a for a in attrs}
    cells = index if index is not None else polygon_index(layer, id_col, attrs, cell_size)
    located = _col(lon).isNotNull() & _col(lat).isNotNull()
    pts = (points.withColumn("_px", F.when(located, mercator_x(lon)))
                 .withColumn("_py", F.when(located, mercator_y(lat)))
                 .withColumn("_row", _cell_number(F.col("_py"), cell_size))
                 .withColumn("_column", _cell_number(F.col("_px"), cell_size)))
    # Each step is its own projection, and no lambda refers to a computed
    # column used only once, so every array is built once per row.
    def key(e):
        return F.struct(e["fid"].alias("fid"), *[e[a].alias(a) for a in attrs])

    joined = (pts.join(cells, ["_row", "_column"], "left")
                 .withColumn("_keys", F.transform(_crossings(F.col("_px"), F.col("_py"), F.col("_edges")), key))
                 .drop("_edges")
                 .withColumn("_best", _odd_lowest(F.col("_keys"))))
    joined = joined.withColumn(out_id, F.col("_best.fid"))
    for attr, out in out_attrs.items():
        joined = joined.withColumn(out, F.col("_best")[attr])
    return joined.drop("_row", "_column", "_keys", "_best", "_px", "_py")


def with_grid_value(df: DataFrame, grid: DataFrame, lon: str, lat: str,
                    origin_lon: float, origin_lat: float, step: float,
                    value: str = "elevation", out: str = "elevation") -> DataFrame:
    """Add the value of the grid cell holding each point; NULL off the grid.

    Cell (i, j) covers lon ``origin_lon + step*i`` to ``+step`` and lat
    ``origin_lat + step*j`` to ``+step``. The grid must hold each cell once.
    """
    g = grid.select(F.col("cell_x").alias("_gx"), F.col("cell_y").alias("_gy"),
                    F.col(value).alias(out))
    keyed = (df.withColumn("_gx", grid_cell(lon, origin_lon, step))
               .withColumn("_gy", grid_cell(lat, origin_lat, step)))
    return keyed.join(g, ["_gx", "_gy"], "left").drop("_gx", "_gy")


def vertex_bounds(geometry: str = "geometry") -> dict[str, Column]:
    """Bounding box of a multipolygon column from all its vertices."""
    verts = F.flatten(F.flatten(F.col(geometry)))
    xs = F.transform(verts, lambda v: v[0])
    ys = F.transform(verts, lambda v: v[1])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys),
            "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


def filter_bbox(layer: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float,
                geometry: str = "geometry") -> DataFrame:
    """Features whose bounding box meets the envelope, touching edges included."""
    b = vertex_bounds(geometry)
    out = layer.withColumns(b)
    return out.filter((F.col("xmax") >= xmin) & (F.col("xmin") <= xmax) &
                      (F.col("ymax") >= ymin) & (F.col("ymin") <= ymax))


def geometry_to_degrees(geometry: str = "geometry") -> Column:
    """Spherical Mercator metres to lon/lat degrees, keeping nesting and vertex order."""
    return F.transform(F.col(geometry), lambda poly: F.transform(
        poly, lambda ring: F.transform(
            ring, lambda v: F.array(mercator_lon(v[0]), mercator_lat(v[1])))))


def centroids(layer: DataFrame, id_col: str = "feature_id", geometry: str = "geometry_deg",
              keep: list[str] | None = None) -> DataFrame:
    """Area-weighted centroid (shoelace) of each multipolygon, and the farthest-vertex radius.

    Outer rings (first ring of each part) add area and holes subtract it,
    whatever the ring orientation. ``radius_m`` is the largest haversine
    distance from the centroid to any vertex.
    """
    keep = keep or []
    parts = layer.select(id_col, *keep, F.posexplode(F.col(geometry)).alias("_p", "poly"))
    rings = parts.select(id_col, *keep, F.posexplode("poly").alias("_r", "ring"))
    n = F.size("ring")
    idx = F.sequence(F.lit(0), n - 2)
    ring = F.col("ring")

    def cross(i):
        return ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1]

    def total(f):
        return F.aggregate(F.transform(idx, f), F.lit(0.0), lambda acc, v: acc + v)

    a2 = total(cross)  # twice the signed area
    mx = total(lambda i: (ring[i][0] + ring[i + 1][0]) * cross(i))
    my = total(lambda i: (ring[i][1] + ring[i + 1][1]) * cross(i))
    sign = F.when(F.col("_r") == 0, 1.0).otherwise(-1.0)
    per_ring = rings.filter(n >= 4).select(
        id_col, *keep, (sign * F.abs(a2) / 2).alias("_w"),
        (sign * F.signum(a2) * mx / 6).alias("_mx"), (sign * F.signum(a2) * my / 6).alias("_my"))
    agg = per_ring.groupBy(id_col, *keep).agg(
        (F.sum("_mx") / F.sum("_w")).alias("cx"), (F.sum("_my") / F.sum("_w")).alias("cy"))
    verts = layer.select(id_col, F.explode(F.flatten(F.flatten(F.col(geometry)))).alias("v"))
    radius = (verts.join(agg.select(id_col, "cx", "cy"), id_col)
                   .groupBy(id_col)
                   .agg(F.max(haversine_m("cy", "cx", F.col("v")[1], F.col("v")[0])).alias("radius_m")))
    return agg.join(radius, id_col, "left")


def filter_land_cover(layer: DataFrame, formation: str = "Bosques", column: str = "formacion") -> DataFrame:
    """Land-cover features of one formation (forest by default)."""
    return layer.filter(F.col(column) == formation)
