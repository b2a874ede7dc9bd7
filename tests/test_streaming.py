"""Streaming upkeep: any order, any batching and restarts give the batch result."""

import os
import random

from pyspark.sql import functions as F

from compare import compare
from encinar.operators.versions import latest_versions
from encinar.plans import queries as Q
from encinar.streaming import observations as ST


def _chunks(spark, small, parts, seed):
    obs = spark.read.parquet(os.path.join(small, "observations.parquet"))
    rows = obs.collect()
    random.Random(seed).shuffle(rows)
    size = (len(rows) + parts - 1) // parts
    return obs, [rows[i * size:(i + 1) * size] for i in range(parts)]


def _write_chunks(spark, obs, chunks, folder, start=0):
    for i, chunk in enumerate(chunks, start):
        spark.createDataFrame(chunk, obs.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def _split_export(spark, small, folder, parts, seed):
    obs, chunks = _chunks(spark, small, parts, seed)
    _write_chunks(spark, obs, chunks, folder)
    return obs


def test_upsert_any_order_and_restart(spark, small, scratch):
    obs, chunks = _chunks(spark, small, 6, seed=11)
    table, ckpt = "file://" + os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # The first run sees half of the export; the job is then restarted after the rest arrives.
    staged = os.path.join(scratch, "staged")
    _write_chunks(spark, obs, chunks[:3], staged)
    def stream():
        return ST.observation_stream(spark, staged + "/*", obs.schema, max_files=1)
    ST.start_upsert(spark, stream(), table, ckpt).awaitTermination()
    first = ST.read_current(spark, table, obs.schema).count()
    _write_chunks(spark, obs, chunks[3:], staged, start=3)
    ST.start_upsert(spark, stream(), table, ckpt).awaitTermination()
    # A replayed batch id changes nothing.
    table_obj = ST.SlicedTable(spark, table)
    before = table_obj.committed()
    ST.upsert_batch(table_obj, obs.limit(5), before)
    assert table_obj.committed() == before
    current = ST.read_current(spark, table, obs.schema)
    assert first <= current.count()
    want = latest_versions(obs)
    assert current.count() == want.count() == obs.select("id").distinct().count()
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()


def test_species_counts_stream_matches_batch(spark, small, scratch):
    src = os.path.join(scratch, "src")
    obs = _split_export(spark, small, src, 5, seed=3)
    root, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    stream = ST.observation_stream(spark, src + "/*", obs.schema, max_files=1)
    ST.start_counts(spark, stream, root, ckpt).awaitTermination()
    got = ST.read_counts(spark, root)
    latest = latest_versions(obs)
    want = (ST._groups(latest, ST.OAK_PROFILE).groupBy("genero", "epithet")
            .agg(F.count(F.lit(1)).alias("n_observations")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_upsert_query_equals_latest(spark, small):
    from encinar.plans.oracles import oracle_queries
    sql = oracle_queries()["observations_latest"]
    assert compare(Q.observations_upsert_stream(spark, small), small, sql) == []


def test_sliced_upsert_rewrites_only_touched_slices(spark, small, scratch):
    obs, chunks = _chunks(spark, small, 4, seed=5)
    ids = sorted({r.id for r in obs.select("id").collect()})
    width = max(1, (ids[-1] - ids[0]) // 6 + 1)
    table = ST.SlicedTable(spark, os.path.join(scratch, "sliced"), width=width)
    for bid, chunk in enumerate(chunks):
        ST.upsert_batch(table, spark.createDataFrame(chunk, obs.schema), bid)
    want = latest_versions(obs)
    current = table.read(obs.schema)
    assert current.count() == want.count()
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()
    # A batch holding the versions of one id touches one slice; the others stay where they were.
    before = table.manifest()
    one = obs.filter(F.col("id") == ids[0])
    ST.upsert_batch(table, one, len(chunks))
    after = table.manifest()
    changed = {s for s in after if after[s] != before.get(s)}
    assert changed == {ids[0] // width}
    assert len(after) == len(before) > 1
    # Replaying an old batch id changes nothing.
    ST.upsert_batch(table, spark.createDataFrame(chunks[0], obs.schema), 0)
    assert table.manifest() == after
    again = table.read(obs.schema)
    assert again.exceptAll(want).isEmpty() and want.exceptAll(again).isEmpty()


def test_first_batch_is_shuffled_once(spark, scratch):
    plans = []

    class Watched(ST.SlicedTable):
        def write(self, df, version):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().write(df, version)

    schema = "id long, updated_at long, quality_grade string"
    rows = [(1, 5, "research"), (1, 4, "casual"), (1, 5, "research"), (25, 1, None), (None, 2, "casual"), (None, 3, None), (-7, 1, "")]
    table = Watched(spark, os.path.join(scratch, "table"), width=10)
    ST.upsert_batch(table, spark.createDataFrame(rows, schema), 0)
    # Its newest versions, once found, are not shuffled again.
    assert "Exchange" not in plans[0].split("InMemoryTableScan")[0]
    assert table.manifest() == {-1: 0, 0: 0, 2: 0}
    newest = {(1, 5, "research"), (25, 1, None), (None, 3, None), (-7, 1, "")}
    assert sorted(map(tuple, table.read(schema).collect()), key=str) == sorted(newest, key=str)
    # Later batches meet these rows: an older version changes nothing, a newer one replaces.
    ST.upsert_batch(table, spark.createDataFrame([(1, 4, "casual"), (25, 2, "research")], schema), 1)
    newest = newest - {(25, 1, None)} | {(25, 2, "research")}
    assert sorted(map(tuple, table.read(schema).collect()), key=str) == sorted(newest, key=str)


def test_empty_first_batch_leaves_an_empty_table(spark, scratch):
    schema = "id long, updated_at long, quality_grade string"
    table = ST.SlicedTable(spark, os.path.join(scratch, "table"))
    ST.upsert_batch(table, spark.createDataFrame([], schema), 0)
    assert table.committed() == 0 and table.read(schema).isEmpty()
    ST.upsert_batch(table, spark.createDataFrame([(1, 5, "research")], schema), 1)
    assert [tuple(r) for r in table.read(schema).collect()] == [(1, 5, "research")]


def test_sliced_counts_match_batch(spark, small, scratch):
    obs, chunks = _chunks(spark, small, 5, seed=9)
    ids = sorted({r.id for r in obs.select("id").collect()})
    width = max(1, (ids[-1] - ids[0]) // 5 + 1)
    state = ST.SlicedTable(spark, os.path.join(scratch, "state"), width=width)
    counts = ST.VersionedTable(spark, os.path.join(scratch, "counts"))
    for bid, chunk in enumerate(chunks):
        ST.count_batch(state, counts, spark.createDataFrame(chunk, obs.schema), bid)
    got = counts.read(ST.GROUP_SCHEMA)
    want = (ST._groups(latest_versions(obs), ST.OAK_PROFILE).groupBy("genero", "epithet")
            .agg(F.count(F.lit(1)).alias("n_observations")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_observations_without_an_id_count_as_one(spark, small, scratch):
    obs = spark.read.parquet(os.path.join(small, "observations.parquet")).limit(40)
    nameless = obs.limit(6).withColumn("id", F.lit(None).cast("long"))
    everything = spark.createDataFrame(obs.unionByName(nameless).collect(), obs.schema)
    table, state = (ST.SlicedTable(spark, os.path.join(scratch, n)) for n in ("table", "state"))
    counts = ST.VersionedTable(spark, os.path.join(scratch, "counts"))
    for batch, rows in enumerate((everything, everything.filter("id IS NULL"))):
        ST.upsert_batch(table, rows, batch)
        ST.count_batch(state, counts, rows, batch)
    want = latest_versions(everything)
    current = table.read(obs.schema)
    assert current.exceptAll(want).isEmpty() and want.exceptAll(current).isEmpty()
    assert counts.read(ST.GROUP_SCHEMA).agg(F.sum("n_observations")).first()[0] == want.count()
