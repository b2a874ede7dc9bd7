"""Results follow their tables, and odd values do not stop a query."""

import os
import shutil

from pyspark.sql import functions as F

from encinar.plans import queries as Q


def _store(small, scratch):
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), os.path.join(scratch, name))
    return scratch


def _replace(spark, store, name, change):
    """Put a changed copy of a table in its place, as another program would."""
    changed = os.path.join(store, f"{name}-changed")
    change(spark.read.parquet(os.path.join(store, f"{name}.parquet"))).write.parquet(changed)
    os.unlink(os.path.join(store, f"{name}.parquet"))
    shutil.move(changed, os.path.join(store, f"{name}.parquet"))


def test_statistics_and_borders_follow_their_tables(spark, small, scratch):
    store = _store(small, scratch)
    before = {r.ID_SP: r.mean_elev for r in Q.specimen_elevation_audit(spark, store).collect() if r.mean_elev}
    Q.point_municipalities(spark, store).collect()
    _replace(spark, store, "specimens", lambda t: t.withColumn("elevation_y", F.lit("100")))
    _replace(spark, store, "boundaries", lambda t: t.withColumn("name", F.concat(F.lit("New "), "name")))
    after = {r.ID_SP: r.mean_elev for r in Q.specimen_elevation_audit(spark, store).collect() if r.mean_elev}
    assert before and set(after.values()) == {100.0}
    towns = [r.MUNICIPIO for r in Q.point_municipalities(spark, store).collect() if r.MUNICIPIO]
    assert towns and all(t.startswith("New ") for t in towns)


def test_accumulation_leaves_out_overlong_years(spark, small, scratch):
    store = _store(small, scratch)
    years = {r.year for r in Q.species_accumulation(spark, store).collect()}
    _replace(spark, store, "specimens", lambda t: t.withColumn(
        "year", F.when(F.col("year") == str(max(years)), "19980321000").otherwise(F.col("year"))))
    assert {r.year for r in Q.species_accumulation(spark, store).collect()} == years - {max(years)}


def test_verification_plan_lists_each_record_once_by_distance(spark, small):
    rows = sorted(Q.field_verification_plan(spark, small).collect(), key=lambda r: r.priority)
    assert len({(r.branch, r.record_id) for r in rows}) == len(rows) > 0
    assert [r.excess_m for r in rows] == sorted((r.excess_m for r in rows), reverse=True)


def test_merged_table_has_no_elevation_statistics(spark, small):
    plan = Q.unified_occurrences(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "stddev" not in plan and "mean_elev" not in plan


def test_specimen_copies_differ_by_any_cell(spark, scratch):
    # Made-up rows: the text columns hold odd values on purpose.
    copies = {1: [("a", "b"), ("a", "b"), ("a", "b")], 2: [("a", "b"), ("a", "b"), ("a", "c")], 3: [(None, "a"), (None, "a")],
              4: [(None, "a"), ("a", None)], 5: [("", "a"), (None, "a")], 6: [("ab", "c"), ("a", "bc")], 7: [("a", "b")],
              8: [("-", "1:a"), (None, "1:a")], 9: [("ñ", None), ("n", None)], 10: [("a1:b", ""), ("a", "b")], None: [("a", "b"), ("a", "b")]}
    rows = [(key, *cells) for key, group in copies.items() for cells in group]
    spark.createDataFrame(rows, "gbifID long, day string, month string").repartition(3).write.parquet(
        os.path.join(scratch, "specimens.parquet"))
    found = Q.duplicate_specimens(spark, scratch)
    assert {r.gbifID: (r.copies, r.identical) for r in found.collect()} == {
        key: (len(group), len(set(group)) == 1) for key, group in copies.items() if len(group) > 1}
    # Rows meet by id in one shuffle, and their texts stay where they were read.
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()
                 if "Exchange" in line]
    assert len(exchanges) == 1 and "month" not in exchanges[0]
