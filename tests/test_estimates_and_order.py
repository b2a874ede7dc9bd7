"""Approximate queries against exact counts, and distributed positions against a sort."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from encinar.operators.ordering import global_position
from encinar.plans import queries as Q


def test_observer_estimates_within_five_percent(spark, data_root):
    root = data_root + "/sf0.01"
    est = {r.epithet: (r.n_observers, r.n_rows) for r in Q.approx_observers_per_species(spark, root).collect()}
    o = Q.Store(spark, root).observations.withColumn("epithet", Q._epithet()).filter("epithet is not null")
    exact = {r.epithet: (r.n, r.rows) for r in o.groupBy("epithet").agg(
        F.count_distinct("user_login").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert est.keys() == exact.keys()
    good = sum(1 for k in exact if abs(est[k][0] - exact[k][0]) <= 0.05 * exact[k][0])
    assert good >= 0.95 * len(exact)
    assert all(est[k][1] == exact[k][1] for k in exact)


def test_quartiles_within_one_percent_of_rank(spark, small):
    c = Q._citizen(Q.Store(spark, small)).filter("elevation is not null")
    values = {}
    for r in c.select("ESPECIE", "elevation").collect():
        values.setdefault(r.ESPECIE, []).append(r.elevation)
    for r in Q.approx_elevation_quartiles(spark, small).collect():
        v = sorted(values[r.ESPECIE])
        n = len(v)
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.q2, 0.5), (r.q3, 0.75)):
            assert q in v
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert min(abs(k - p * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_global_position_matches_sort(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randint(0, 50), rnd.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long, s string").repartition(9)
    order = [F.col("v").desc(), F.col("s").asc_nulls_last(), F.col("k").asc()]
    got = {r.k: r.position for r in global_position(df, order).collect()}
    want = {r.k: r.p for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_daily_tracks_sum_steps(spark, small):
    t = Q.waypoint_track(spark, small)
    days = Q.daily_tracks(spark, small)
    assert days.agg(F.sum("n_points")).first()[0] == t.count()
    assert all(not math.isnan(r.track_m) and r.track_m >= 0 for r in days.collect())
