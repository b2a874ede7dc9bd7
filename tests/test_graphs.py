"""Clusters, nearest neighbours and pointer chains against brute force."""

import random

import numpy as np

from encinar.functions.geo import haversine_py
from encinar.operators import clusters
from encinar.operators.clusters import distance_clusters
from encinar.operators.graphs import connected_components, follow_pointers
from encinar.operators.nearest import nearest_points


def _brute_clusters(pts, d):
    n = len(pts)
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i in range(n):
        for j in range(i + 1, n):
            if haversine_py(pts[i][1], pts[i][2], pts[j][1], pts[j][2]) <= d:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(pts[i][0])
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_clusters_match_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    # Made-up observations: chains, repeats at one spot, isolated points, a high-latitude group.
    for i in range(150):
        pts.append((i, 20.0 + rnd.uniform(0, 0.03), -101.0 + rnd.uniform(0, 0.03)))
    for i in range(150, 170):
        pts.append((i, 20.5, -100.5))
    for i in range(170, 200):
        pts.append((i, 20.8 + i * 0.0019, -100.2))
    for i in range(200, 230):
        pts.append((i, 70.0 + rnd.uniform(0, 0.01), 10.0 + rnd.uniform(0, 0.04)))
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in distance_clusters(df, "id", "lat", "lon", 250.0).collect()}
    assert got == _brute_clusters(pts, 250.0)


def test_clusters_with_dense_spots_and_small_groups(spark):
    """Dense spots force bucketed point checks; the clusters must not change."""
    rnd = random.Random(8)
    pts = []
    # Made-up observations: two dense spots about 240-260 m apart, and a loose scatter.
    for i in range(120):
        pts.append((i, 21.0 + rnd.uniform(0, 0.0004), -101.0 + rnd.uniform(0, 0.0004)))
    for i in range(120, 240):
        pts.append((i, 21.0 + rnd.uniform(0, 0.0004), -100.9971 + rnd.uniform(0, 0.0004)))
    for i in range(240, 300):
        pts.append((i, 21.0 + rnd.uniform(-0.01, 0.01), -101.0 + rnd.uniform(-0.01, 0.01)))
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    expected = _brute_clusters(pts, 250.0)
    for refine, group in ((4, 7), (1, 3), (8, 50)):
        out = distance_clusters(df, "id", "lat", "lon", 250.0, refine=refine, max_group=group)
        got = {r.id: (r.cluster_id, r.cluster_size) for r in out.collect()}
        assert got == expected, (refine, group)


def test_clusters_across_tiles(spark):
    """A strip of made-up observations over several tiles, north and south of the equator."""
    rnd = random.Random(12)
    pts = [(i, rnd.uniform(-0.015, 0.015), rnd.uniform(-0.1, 0.1)) for i in range(700)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in distance_clusters(df, "id", "lat", "lon", 250.0).collect()}
    assert got == _brute_clusters(pts, 250.0)


def test_dense_areas_leave_few_links(spark, monkeypatch):
    """The search for components gets links between groups of cells, not between cells."""
    links = []

    def counted(edges, *names):
        links.append(edges.count())
        return connected_components(edges, *names)

    monkeypatch.setattr(clusters, "connected_components", counted)
    grid = spark.range(16_000).selectExpr("id", "20 + 0.0007 * (id div 400) AS lat", "-101 + 0.0007 * (id % 400) AS lon")
    found = distance_clusters(grid, "id", "lat", "lon", 250.0).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in found] == [(0, 16_000)]
    assert sum(links) < 2_000


def test_connected_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(1000, 1001)], "src long, dst long")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert set(labels.values()) == {0, 1000}
    assert all(labels[i] == 0 for i in range(301))


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(5)
    targets = [(100 + i, 20 + rnd.uniform(0, 0.2), -101 + rnd.uniform(0, 0.2)) for i in range(80)]
    targets.append((999, targets[0][1], targets[0][2]))  # a tie: lower id must win
    queries = [(i, 20 + rnd.uniform(-0.5, 0.7), -101 + rnd.uniform(-0.5, 0.7)) for i in range(120)]
    queries.append((500, None, 1.0))
    q = spark.createDataFrame(queries, "k long, lat double, lon double")
    t = spark.createDataFrame(targets, "ID long, lat double, lon double")
    got = {r.k: (r.ID, r.distance_m) for r in nearest_points(q, "lat", "lon", t, "ID", "lat", "lon").collect()}
    for k, lat, lon in queries:
        if lat is None:
            assert got[k] == (None, None)
            continue
        d = np.array([haversine_py(lat, lon, tl, tn) for _, tl, tn in targets])
        best = min((dist, tid) for dist, (tid, _, _) in zip(d, targets))
        assert got[k][0] == best[1]
        assert abs(got[k][1] - best[0]) < 1e-6


def test_nearest_across_the_180th_meridian_and_at_one_spot(spark):
    rnd = random.Random(3)
    targets = [(i, rnd.uniform(-1, 1), rnd.choice([-1, 1]) * rnd.uniform(179.9, 180)) for i in range(300)]
    targets += [(1000 + i, 0.5, 179.5) for i in range(200)] + [(5000, float("nan"), 3.0), (5001, None, 3.0)]
    queries = [(i, rnd.uniform(-1, 1), rnd.choice([-1, 1]) * rnd.uniform(179.4, 180)) for i in range(150)]
    q = spark.createDataFrame(queries + [(900, float("nan"), 1.0)], "k long, lat double, lon double")
    t = spark.createDataFrame(targets, "ID long, lat double, lon double")
    got = {r.k: (r.ID, r.distance_m) for r in nearest_points(q, "lat", "lon", t, "ID", "lat", "lon").collect()}
    assert got.pop(900) == (None, None) and len(got) == len(queries)
    for k, lat, lon in queries:
        best = min((haversine_py(lat, lon, tl, tn), tid) for tid, tl, tn in targets[:500])
        assert got[k][0] == best[1] and abs(got[k][1] - best[0]) < 1e-6


def test_nearest_splits_dense_cells(spark):
    """Cells above the group limits are split on both sides; answers stay exact."""
    rnd = random.Random(11)
    # Many targets and queries inside one 0.01-degree cell, plus a sparse spread.
    targets = [(10 + i, 20.003 + rnd.uniform(0, 0.004), -101.003 + rnd.uniform(0, 0.004)) for i in range(60)]
    targets += [(200 + i, 20 + rnd.uniform(-0.3, 0.3), -101 + rnd.uniform(-0.3, 0.3)) for i in range(15)]
    targets.append((999, targets[5][1], targets[5][2]))  # a tie across buckets: lower id must win
    queries = [(i, 20.003 + rnd.uniform(0, 0.004), -101.003 + rnd.uniform(0, 0.004)) for i in range(70)]
    queries += [(100 + i, 20 + rnd.uniform(-0.6, 0.6), -101 + rnd.uniform(-0.6, 0.6)) for i in range(20)]
    queries.append((300, targets[5][1], targets[5][2]))
    queries.append((301, targets[5][1], targets[5][2]))  # the same position twice
    q = spark.createDataFrame(queries, "k long, lat double, lon double")
    t = spark.createDataFrame(targets, "ID long, lat double, lon double")
    for per_call in (200_000, 10):
        out = nearest_points(q, "lat", "lon", t, "ID", "lat", "lon", max_queries=7, max_targets=5,
                             rows_per_group=per_call)
        got = {r.k: (r.ID, r.distance_m) for r in out.collect()}
        assert len(got) == len(queries)
        for k, lat, lon in queries:
            best = min((haversine_py(lat, lon, tl, tn), tid) for tid, tl, tn in targets)
            assert got[k][0] == best[1], (k, per_call)
            assert abs(got[k][1] - best[0]) < 1e-6


def test_pointer_chains(spark):
    rows = [("1", "ACCEPTED", "a", "1"), ("2", "SYNONYM", "b", "1"), ("3", "SYNONYM", "c", "2"),
            ("4", "SYNONYM", "d", "5"), ("5", "SYNONYM", "e", "4"), ("6", "SYNONYM", "f", None),
            ("7", "SYNONYM", "g", "77"), ("1", "DOUBTFUL", "a2", "1")]
    df = spark.createDataFrame(rows, "ID_SP string, status string, specificEpithet string, accepted_id string")
    got = {(r.ID_SP, r.status): (r.final_id, r.hops) for r in follow_pointers(df).collect()}
    assert got[("1", "ACCEPTED")] == ("1", 0)
    assert got[("2", "SYNONYM")] == ("1", 1)
    assert got[("3", "SYNONYM")] == ("1", 2)
    assert got[("4", "SYNONYM")] == (None, 2)
    assert got[("6", "SYNONYM")] == (None, 0)
    assert got[("7", "SYNONYM")] == (None, 0)
    assert got[("1", "DOUBTFUL")] == ("1", 1)
