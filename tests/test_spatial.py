"""Point-in-polygon, grid lookup, bounds and centroids against brute-force Python."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encinar.functions.geo import MERCATOR_RADIUS
from encinar.operators import spatial as S


def _square(cx, cy, r):
    return [[cx - r, cy - r], [cx + r, cy - r], [cx + r, cy + r], [cx - r, cy + r], [cx - r, cy - r]]


def _diamond(cx, cy, r):
    return [[cx, cy - r], [cx + r, cy], [cx, cy + r], [cx - r, cy], [cx, cy - r]]


def _to_lonlat(x, y):
    return math.degrees(x / MERCATOR_RADIUS), math.degrees(math.atan(math.sinh(y / MERCATOR_RADIUS)))


def _even_odd(x, y, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


# Made-up layer: a square with a square hole, a two-part feature, a tile sharing an edge.
LAYER = [
    (1, "holed", [[_square(0, 0, 10000), _square(0, 0, 3000)]]),
    (2, "two parts", [[_diamond(30000, 0, 5000)], [_diamond(50000, 0, 5000)]]),
    (3, "east tile", [[[[10000, -10000], [20000, -10000], [20000, 10000], [10000, 10000], [10000, -10000]]]]),
    (4, "overlaps 1", [[_square(5000, 5000, 2000)]]),
]


def _floats(geom):
    return [[[[float(v) for v in pt] for pt in ring] for ring in poly] for poly in geom]


def _layer(spark):
    return spark.createDataFrame([(f, n, _floats(g)) for f, n, g in LAYER], "feature_id long, name string, "
                                        "geometry array<array<array<array<double>>>>")


def _expected(x, y):
    hits = [fid for fid, _, geom in LAYER if _even_odd(x, y, [r for poly in geom for r in poly])]
    return min(hits) if hits else None


def test_locate_known_points(spark):
    pts = [(0.0, 0.0), (6000.0, 0.0), (15000.0, 0.0), (30000.0, 0.0), (50000.0, 1000.0),
           (40000.0, 0.0), (5000.0, 5000.0), (90000.0, 0.0)]
    rows = [(i,) + _to_lonlat(x, y) for i, (x, y) in enumerate(pts)] + [(99, None, 1.0), (98, 1.0, None)]
    df = spark.createDataFrame(rows, "pid long, lon double, lat double")
    out = S.locate_points(df, _layer(spark), "lon", "lat", attrs=["name"], out_id="fid",
                          out_attrs={"name": "fname"}, cell_size=700.0)
    got = {r.pid: (r.fid, r.fname) for r in out.collect()}
    assert out.count() == len(rows)
    assert got[0] == (None, None)          # inside the hole
    assert got[1] == (1, "holed")
    assert got[2] == (3, "east tile")
    assert got[3][0] == 2 and got[4][0] == 2  # both parts
    assert got[5] == (None, None)          # between the parts
    assert got[6] == (1, "holed")          # overlap: lowest id
    assert got[7] == (None, None)
    assert got[99] == (None, None) and got[98] == (None, None)


@settings(max_examples=10, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([500.0, 1000.0, 7000.0]))
def test_locate_matches_brute_force(spark, seed, size):
    rnd = random.Random(seed)
    pts = [(i, rnd.uniform(-15000, 60000), rnd.uniform(-12000, 12000)) for i in range(60)]
    df = spark.createDataFrame([(i,) + _to_lonlat(x, y) for i, x, y in pts], "pid long, lon double, lat double")
    out = S.locate_points(df, _layer(spark), "lon", "lat", out_id="fid", cell_size=size)
    got = {r.pid: r.fid for r in out.collect()}
    proj = {r.pid: (r.x, r.y) for r in df.select(
        "pid", (F.lit(MERCATOR_RADIUS) * F.radians("lon")).alias("x"),
        (F.lit(MERCATOR_RADIUS) * F.asinh(F.tan(F.radians("lat")))).alias("y")).collect()}
    assert got == {pid: _expected(*proj[pid]) for pid in proj}


def test_locate_does_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    rows = [(i,) + _to_lonlat(rnd.uniform(-15000, 60000), rnd.uniform(-12000, 12000)) for i in range(200)]
    df = spark.createDataFrame(rows, "pid long, lon double, lat double")
    a = {tuple(r) for r in S.locate_points(df.repartition(1), _layer(spark), "lon", "lat", out_id="f").collect()}
    b = {tuple(r) for r in S.locate_points(df.repartition(7), _layer(spark), "lon", "lat", out_id="f").collect()}
    assert a == b


def test_cells_inside_one_polygon_have_one_edge(spark):
    size = 1000.0
    circle = [[20000 * math.cos(a) + 7, 20000 * math.sin(a) + 3] for a in (2 * math.pi * i / 5000 for i in range(5000))]
    layer = spark.createDataFrame([(1, _floats([[circle + circle[:1]]]))],
                                  "feature_id long, geometry array<array<array<array<double>>>>")
    cells = {(r["row"], r["column"]): len(r["edges"]) for r in S.edge_cells(S.polygon_edges(layer), size).collect()}
    inside = [(r, c) for r in range(-20, 20) for c in range(-20, 20)
              if max(math.hypot(x * size, y * size) for x in (c, c + 1) for y in (r, r + 1)) < 19000]
    assert len(inside) > 900 and all(cells[cell] == 1 for cell in inside)


def test_grid_lookup(spark):
    grid = spark.createDataFrame([(0, 0, 10.0), (1, 0, None), (0, 1, 30.0)], "cell_x long, cell_y long, elevation double")
    pts = spark.createDataFrame([(1, -102.295, 19.705), (2, -102.285, 19.705), (3, -102.295, 19.715),
                                 (4, -110.0, 19.7), (5, None, 19.7)], "k long, lon double, lat double")
    out = S.with_grid_value(pts, grid, "lon", "lat", -102.3, 19.7, 0.01)
    assert {r.k: r.elevation for r in out.collect()} == {1: 10.0, 2: None, 3: 30.0, 4: None, 5: None}


def test_bbox_filter_touching_edges(spark):
    out = S.filter_bbox(_layer(spark), 20000.0, -100.0, 25000.0, 100.0)
    assert sorted(r.feature_id for r in out.collect()) == [2, 3]


def test_centroid_of_holed_square_and_diamond(spark):
    geom = [[[[-1.0, -1.0], [1.0, -1.0], [1.0, 1.0], [-1.0, 1.0], [-1.0, -1.0]],
             [[0.0, 0.0], [0.5, 0.0], [0.5, 0.5], [0.0, 0.5], [0.0, 0.0]]]]
    df = spark.createDataFrame([(1, geom)], "feature_id long, geometry_deg array<array<array<array<double>>>>")
    r = S.centroids(df, "feature_id", "geometry_deg").first()
    # Area 4 minus a 0.25 hole centred at (0.25, 0.25): centroid shifts away from the hole.
    assert math.isclose(r.cx, -0.25 * 0.25 / 3.75, abs_tol=1e-12)
    assert math.isclose(r.cy, -0.25 * 0.25 / 3.75, abs_tol=1e-12)
    assert r.radius_m > 0
