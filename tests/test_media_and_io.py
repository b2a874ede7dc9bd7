"""Photo filing and table sources/sinks on files the tests create."""

import os

from pyspark.sql import functions as F
from encinar.plans import queries as Q
from encinar.sources import tables as T


def _make_store(root):
    # Made-up photo store: two folders, one name in both, a deeper file and an empty file.
    files = {"campo/COL-1/IMG_1.JPG": b"aaa", "campo/COL-1/IMG_2.JPG": b"bbbb",
             "campo/COL-2/IMG_2.JPG": b"cc", "campo/COL-2/_DSC9.JPG": b"",
             "campo/COL-2/originales/IMG_3.JPG": b"d"}
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    return files


def test_table_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1.5, None), (None, None, "x")], "s string, d double, t string")
    path = T.write_table(df, scratch, "especies")
    T.write_table(df.limit(1), scratch, "especies")
    back = spark.read.parquet(path)
    assert back.schema == df.schema and back.count() == 1
    try:
        T.write_table(df, scratch, "")
        raise AssertionError("a table name is required")
    except ValueError:
        pass


def test_text_csv_and_waypoints(spark, scratch):
    sheet = os.path.join(scratch, "sheet.csv")
    with open(sheet, "w", encoding="utf-8") as fh:
        fh.write("ID_SP,genero\n 1 ,Quercus \n2,\n")
    rows = T.read_text_csv(spark, sheet).collect()
    assert [(r.ID_SP, r.genero) for r in rows] == [("1", "Quercus"), ("2", None)]
    wp = os.path.join(scratch, "gps.csv")
    with open(wp, "w", encoding="utf-8") as fh:
        fh.write("ID,lat,lon,ele,time,magvar,name\n"
                 "2,20.95,-100.14,2618.9,2024-03-21T19:00:25Z,,MAD01\n"
                 "1,20.96,-100.13,2421.3,2024-03-21T18:34:43Z,,LA PRESA\n")
    w = T.read_waypoints_csv(spark, wp)
    assert w.schema == T.WAYPOINT_SCHEMA
    got = w.orderBy("time").collect()
    assert [r.ID for r in got] == [1, 2] and got[0].name == "LA PRESA" and got[0].magvar is None
    assert str(got[0].time) == "2024-03-21 18:34:43"


def test_review_queue_written_in_two_parts(spark, small, scratch):
    queue, rest = Q.write_review_queue(spark, small, scratch)
    total = Q.flag_frequencies(spark, small).agg(F.sum("n")).first()[0]
    q, r = spark.read.parquet(queue), spark.read.parquet(rest)
    assert q.filter("branch is null").count() == 0
    assert q.count() == Q.elevation_review_queue(spark, small).count()
    assert r.filter("inRange = 0").count() == 0
    assert q.count() + r.filter("inRange is not null").count() == total


def test_geojson_layer_and_publish(spark, scratch):
    from encinar.sources.layers import assign_srid, read_layer
    path = os.path.join(scratch, "layer.geojsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"type":"Feature","properties":{"name":"A"},"geometry":{"type":"Polygon",'
                 '"coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}\n')
        fh.write('{"type":"Feature","properties":{"name":"B"},"geometry":{"type":"MultiPolygon",'
                 '"coordinates":[[[[0,0],[2,0],[2,2],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}}\n')
    layer = assign_srid(read_layer(spark, path, "geojsonl"), 900913)
    rows = {r.properties["name"]: r for r in layer.collect()}
    assert len(rows["A"].geometry) == 1 and len(rows["B"].geometry) == 2
    assert rows["A"].srid == 3857
    targets = [(os.path.join(scratch, "one"), "t"), (os.path.join(scratch, "two"), "t")]
    paths = T.publish_table(layer.select(F.col("properties")["name"].alias("name")), targets)
    assert [spark.read.parquet(p).count() for p in paths] == [2, 2]


def test_read_sites_stacks_by_name(spark, scratch):
    paths = {}
    for code, body in (("norte", "a,b\n1,x\n"), ("sur", "b,a\ny,2\n")):
        p = os.path.join(scratch, f"{code}.csv")
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(body)
        paths[code] = p
    got = sorted(tuple(r) for r in T.read_sites(spark, paths).select("site", "a", "b").collect())
    assert got == [("norte", "1", "x"), ("sur", "2", "y")]


def test_make_point(spark):
    from encinar.functions.geo import make_point
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (float("nan"), 1.0)], "lon double, lat double")
    got = [r[0] for r in df.select(make_point("lon", "lat")).collect()]
    assert got[0].lon == 1.0 and got[0].lat == 2.0 and got[1] is None and got[2] is None
