"""Monitoring queries against brute force, on the irregular store and on made-up rows."""

import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from encinar.functions.text import DECIMAL_PATTERN, match_key
from encinar.operators.hulls import hull_areas
from encinar.operators.spelling import nearest_spellings
from encinar.plans import queries
from encinar.sources.releases import ReleaseStore

RADIUS = 6378137.0


def test_nearest_spellings_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("encinar.operators.spelling.CATALOGUE_BLOCK", 3)
    monkeypatch.setattr("encinar.operators.spelling.WORD_BLOCK", 2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    catalogue = ["eduardi", "rugosa", "rugosi", "ñame", "abc", "abd", "crassifolia", "potosina", ""]
    words = ["eduardii", "rugos", "name", "abe", "", "x" * 300, "potosína", "crasipholia", "ab"]
    found = nearest_spellings(spark.createDataFrame([(w,) for w in words + [None, "ab"]], "w string"),
                              spark.createDataFrame([(c,) for c in catalogue + [None, "abc"]], "c string"), "w", "c")
    got = {r.w: (r.distance, r.suggestion) for r in found.collect()}
    assert got == {w: min((distance(w, c), c) for c in catalogue) for w in words}
    none = spark.createDataFrame([], "c string")
    assert nearest_spellings(spark.createDataFrame([("a",)], "w string"), none, "w", "c").collect() == []


def test_match_key_ignores_case_accents_and_blanks(spark):
    texts = ["Cañón  del\tÁguila ", "CAÑÓN DEL AGUILA", " ", None, " Ünal"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(match_key("t").alias("k")).collect()
    assert [r.k for r in rows] == ["canon del aguila", "canon del aguila", None, None, "unal"]


def test_hull_areas(spark):
    rng = np.random.default_rng(1)
    cloud = rng.uniform(-1, 1, (3_000, 2))
    cloud = cloud[(cloud ** 2).sum(axis=1) < 1]
    ring = [(math.cos(a), math.sin(a)) for a in np.linspace(0, 2 * math.pi, 12, endpoint=False)]
    square = [(x / 4, y / 4) for x in range(5) for y in range(5)]
    rows = [("disc", *map(float, p)) for p in [*cloud, *ring, *ring]] + [("square", *p) for p in square * 2]
    rows += [("line", float(i), 2.0 * i) for i in range(9)] + [("point", 1.0, 1.0), ("point", None, 1.0)]
    areas = {r.k: r.area for r in hull_areas(spark.createDataFrame(rows, "k string, x double, y double").repartition(7),
                                             "k", "x", "y").collect()}
    # The largest polygon that the points span: no triangle of a fan around the centre is cut off.
    points = np.array([p for k, *p in rows if k == "disc"])
    angles = np.linspace(0, 2 * math.pi, 20_000, endpoint=False)
    corners = points[np.unique((points @ np.stack([np.cos(angles), np.sin(angles)])).argmax(axis=0))]
    corners = corners[np.argsort(np.arctan2(corners[:, 1], corners[:, 0]))]
    x, y = corners.T
    assert areas["disc"] == pytest.approx(abs(x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2, rel=1e-5)
    assert (areas["square"], areas["line"], areas["point"]) == (1.0, 0.0, 0.0)


def inside(boundaries, lon, lat):
    """Ids of the features around a point, by the even-odd rule over all their edges."""
    if abs(lon) > 180 or abs(lat) > 90:
        return []
    px, py = RADIUS * math.radians(lon), RADIUS * math.asinh(math.tan(math.radians(lat)))
    found = []
    for feature, geometry in boundaries:
        odd = False
        for ring in (r for polygon in geometry for r in polygon):
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                odd ^= (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        found += [feature] if odd else []
    return found


def metres(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1, h)))


def number(text):
    return float(text.strip()) if isinstance(text, str) and re.match(DECIMAL_PATTERN, text.strip()) else None


def folded(text):
    if not isinstance(text, str):
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return " ".join(bare.lower().split()) or None


@pytest.fixture(scope="module")
def irregular(odd):
    def table(name, columns):
        return pd.read_parquet(os.path.join(odd, f"{name}.parquet"), columns=columns).itertuples(index=False, name=None)

    layer = [(f, [[[tuple(map(float, p)) for p in ring] for ring in polygon] for polygon in g]) for f, g in table("boundaries", ["feature_id", "geometry"])]
    rows = [("specimens", i, x, y, place, None) for i, x, y, place in
            table("specimens", ["gbifID", "decimalLongitude", "decimalLatitude", "LOCALIDAD"])]
    rows += [("literature", *r) for r in table("literature", ["record_id", "LONGITUD", "LATITUD", "LOCALIDAD", "MUNICIPIO"])]
    return layer, rows


def test_a_broken_release_leaves_the_last_one(spark, scratch):
    store = ReleaseStore(spark, f"{scratch}/store")
    assert store.tables() == {}
    old, new = spark.range(3), spark.range(5)
    store.release([("a", f"{scratch}/x", old), ("b", f"{scratch}/y", old)])
    fails = spark.range(1).selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up"):
        store.release([("a", f"{scratch}/x", new), ("b", f"{scratch}/y", fails)])
    assert [store.read_released(n).count() for n in "ab"] == [3, 3]
    store.release([("a", f"{scratch}/x", new), ("c", f"{scratch}/x", new)])
    assert [store.read_released(n).count() for n in "abc"] == [5, 3, 5]
    with pytest.raises(ValueError):
        store.release([("../a", scratch, new)])
    with pytest.raises(KeyError):
        store.read_released("d")


@pytest.mark.parametrize("municipality", [True, False])
def test_merged_table_joins_no_lookup_that_it_does_not_need(spark, odd, municipality):
    merged = queries._unified(queries.Store(spark, odd), municipality)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "cell_x" not in plan and "_gx" not in plan
    assert ("_edges" in plan) == municipality
