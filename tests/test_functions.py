"""Scalar expressions against hand-written vectors."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encinar.functions import geo, text
from encinar.operators.quality import elevation_flag

FLAG_VECTORS = [
    # elev, min, max, tolerance, flag
    (2000, 1800, 2600, 100, 1), (1800, 1800, 2600, 100, 1), (2600, 1800, 2600, None, 1),
    (1700, 1800, 2600, 100, 2), (2700, 1800, 2600, 100, 2), (2701, 1800, 2600, 100, 0),
    (2601, 1800, 2600, 0, 0), (1000, 1800, None, 100, 0), (2700, 1800, 2600, None, None),
    (None, 1800, 2600, 100, None), (2000, None, None, 100, None), (2000, 1800, None, 100, None),
    (1750, 1800, None, 100, None),
]


def test_elevation_flag(spark):
    df = spark.createDataFrame([tuple(float(v) if v is not None else None for v in r[:4]) + (r[4],)
                                for r in FLAG_VECTORS], "e double, lo double, hi double, tol double, want int")
    got = df.select(elevation_flag("e", "lo", "hi", "tol").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_to_number(spark):
    vals = ["1e3", "1,200", "s/d", " 2100 m", "2100", "-99.5", "+.5", "1.2e3", None, "NaN", "1."]
    want = [1000.0, None, None, None, 2100.0, -99.5, 0.5, 1200.0, None, None, 1.0]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    assert [r[0] for r in df.select(text.to_number("t")).collect()] == want


def test_paste_and_dates(spark):
    df = spark.createDataFrame([(None, None, None), ("5", "3", "1998"), (None, "3", "1998")],
                               "d string, m string, y string")
    out = df.select(text.paste("d", "m").alias("a"),
                    text.scrub_partial_dates(text.paste("d", "m", "y", sep="/")).alias("f")).collect()
    assert [r.a for r in out] == ["NA NA", "5 3", "NA 3"]
    assert [r.f for r in out] == [None, "5/3/1998", None]


def test_name_parts(spark):
    names = ["Quercus", "Quercus × dysophylla", "Quercus sect. Lobatae", "quercus  rugosa var. x",
             "Quercus eduardii", None, "Quercus péndula"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(text.word_run("n", 0).alias("g"),
                     text.respell(text.word_run("n", 1), [("eduardii$", "eduardi")]).alias("e")).collect()
    assert [(r.g, r.e) for r in rows] == [("Quercus", None), ("Quercus", "dysophylla"), ("Quercus", "sect"),
                                          ("quercus", "rugosa"), ("Quercus", "eduardi"), (None, None),
                                          ("Quercus", "péndula")]


def test_parse_ymd_and_number_text(spark):
    df = spark.createDataFrame([("2024-3-5", 30.0), ("2024-03-21 10:00", 12.5), ("2024-02-30", None),
                                ("21/3/2024", 7.0), (None, 1e6)], "t string, x double")
    rows = df.select(text.parse_ymd("t").alias("d"), text.number_to_text("x").alias("s")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 3, 5), dt.date(2024, 3, 21), None, None, None]
    assert [r.s for r in rows] == ["30", "12.5", None, "7", "1000000"]


def test_mercator_example(spark):
    df = spark.createDataFrame([(-11450512.790618, 2246922.5681568)], "x double, y double")
    r = df.select(geo.mercator_lon("x").alias("lon"), geo.mercator_lat("y").alias("lat")).first()
    assert math.isclose(r.lon, -102.861707, abs_tol=1e-6)
    assert math.isclose(r.lat, 19.779455, abs_tol=1e-6)


@settings(max_examples=25, deadline=None)
@given(st.floats(-179.9, 179.9), st.floats(-84.0, 84.0))
def test_mercator_round_trip(spark, lon, lat):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    r = df.select(geo.mercator_lon(geo.mercator_x("lon")).alias("a"),
                  geo.mercator_lat(geo.mercator_y("lat")).alias("b")).first()
    assert math.isclose(r.a, lon, abs_tol=1e-9) and math.isclose(r.b, lat, abs_tol=1e-9)


def test_haversine_matches_python(spark):
    pts = [(20.0, -101.0, 20.5, -100.5), (19.7, -102.3, 19.7, -102.29), (0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_m("a", "b", "c", "d")).collect()]
    for g, p in zip(got, pts):
        assert math.isclose(g, geo.haversine_py(*p), rel_tol=1e-12, abs_tol=1e-9)


def test_clean_text(spark):
    df = spark.createDataFrame([("  a ",), ("",), ("   ",), (None,)], "t string")
    assert [r[0] for r in df.select(text.clean_text("t")).collect()] == ["a", None, None, None]
