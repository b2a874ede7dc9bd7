"""Plan shape of the batch jobs: no Cartesian products, no Python UDFs, pruned scans."""

import pytest

from encinar.plans import queries as Q

BATCH_QUERIES = ["specimen_elevation_audit", "literature_records", "citizen_records",
                 "unified_occurrences", "report_map_points",
                 "records_by_region"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python(spark, small, name):
    plan = _plan(getattr(Q, name)(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def _formatted(spark, df):
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_audit_scan_is_pruned(spark, small):
    text = _formatted(spark, Q.specimen_elevation_audit(spark, small))
    assert "ReadSchema: struct<gbifID:bigint,ID_SP:string,basisOfRecord:string,elevation_y:string>" in text


def test_specimens_are_not_shuffled_for_statistics(spark, small):
    plan = _plan(Q.specimen_elevation_audit(spark, small))
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_broadcast_only_within_row_and_weight_limits(spark):
    from pyspark.sql import functions as F

    from encinar.operators.joins import bounded_broadcast
    big = spark.range(0, 2000).withColumn("k", F.col("id") % 50)
    side = spark.range(0, 50).withColumnRenamed("id", "k").withColumn("items", F.array_repeat(F.lit(1.0), 40))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        small_side = bounded_broadcast(side, weight=F.size("items"), max_weight=10_000)
        heavy_side = bounded_broadcast(side.withColumn("v", F.lit(2)), weight=F.size("items"), max_weight=100)
        many_rows = bounded_broadcast(side.withColumn("v", F.lit(3)), max_rows=10)
        assert "BroadcastHashJoin" in _plan(big.join(small_side, "k"))
        for s in (heavy_side, many_rows):
            j = big.join(s, "k")
            assert "BroadcastHashJoin" not in _plan(j)
            assert j.count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
