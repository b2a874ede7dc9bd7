"""Graph operators over DataFrames: pointer chains and connected components.

Both run as a short loop, on the Spark driver, of distributed joins. Each round's state is
checkpointed to the shared checkpoint folder, which cuts the plan lineage
and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encinar.operators.taxonomy import preferred_by_key
from encinar.session import checkpoint_root, written


def follow_pointers(taxa: DataFrame, key: str = "ID_SP", pointer: str = "accepted_id",
                    status: str = "status", target: str = "ACCEPTED") -> DataFrame:
    """Resolve each row to the first ``target``-status row reached by following ``pointer``.

    A pointer leads to the preferred row with that key (accepted, then
    synonym, then others). ``hops`` counts links followed, 0 for a row that
    already has the target status. A NULL or dangling pointer, or a chain
    that comes back to a row it has passed, gives a NULL ``final_id``.
    Returns ``ID_SP, status, specificEpithet, final_id, hops``.
    """
    checkpoint_root(taxa.sparkSession)
    cols = taxa.columns
    pref = preferred_by_key(taxa, key)
    nxt = pref.select(F.col(key).alias("_nk"), F.col(status).alias("_ns"),
                      F.col(pointer).alias("_np"))
    pref_rows = pref.select(F.col(key).alias("_pk"), F.struct(*cols).alias("_prow"))
    start = taxa.withColumn("_row", F.struct(*cols)).withColumn("_rid", F.monotonically_increasing_id())
    start = start.join(pref_rows, start[key] == pref_rows["_pk"], "left")
    # The start row counts as visited only if it is the row its key leads to.
    is_pref = F.coalesce(F.col("_row").eqNullSafe(F.col("_prow")), F.lit(False))
    accepted = F.col(status) == target
    state = start.select(
        "_rid", key, status, "specificEpithet",
        F.when(accepted, F.col(key)).alias("final_id"),
        F.lit(0).alias("hops"),
        F.when(accepted | F.col(pointer).isNull(), F.lit(True)).otherwise(F.lit(False)).alias("_done"),
        F.col(pointer).alias("_cur"),
        F.when(is_pref, F.array(F.col(key))).otherwise(F.array().cast("array<string>")).alias("_seen"),
    ).checkpoint(eager=True)
    done = state.filter("_done").drop("_cur", "_seen")
    active = state.filter(~F.col("_done"))
    while not active.isEmpty():
        j = active.join(nxt, active["_cur"] == nxt["_nk"], "left")
        matched = F.col("_nk").isNotNull()
        hops = F.when(matched, F.col("hops") + 1).otherwise(F.col("hops"))
        revisit = matched & F.array_contains("_seen", F.col("_cur"))
        reached = matched & ~revisit & (F.col("_ns") == target)
        stop = ~matched | revisit | reached | F.col("_np").isNull()
        step = j.select(
            "_rid", key, status, "specificEpithet",
            F.when(reached, F.col("_cur")).alias("final_id"),
            hops.alias("hops"),
            stop.alias("_done"),
            F.col("_np").alias("_cur"),
            F.array_append("_seen", F.col("_cur")).alias("_seen"),
        ).checkpoint(eager=True)
        done = done.unionByName(step.filter("_done").drop("_cur", "_seen"))
        active = step.filter(~F.col("_done"))
    return done.select(key, status, "specificEpithet", "final_id", F.col("hops").cast("int"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node of an undirected graph with the smallest node of its component.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edge set stops changing; it then forms one star around each component's
    minimum. Nodes are longs. Returns ``node, component`` for every node
    that appears in an edge (isolated nodes are the caller's to add).
    """
    e = written(edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
                .filter("u != v").distinct(), "edges")

    def both_ways(df):
        return df.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
            df.select(F.col("v").alias("a"), F.col("u").alias("b")))

    def large_star(df):
        d = both_ways(df)
        m = d.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        out = d.filter(F.col("b") > F.col("a")).join(m.hint("merge"), "a").select(F.col("b").alias("x"), "m")
        return out.select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")) \
                  .filter("u != v").distinct()

    def small_star(df):
        d = both_ways(df).filter(F.col("b") <= F.col("a"))
        m = d.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        j = d.join(m.hint("merge"), "a")
        out = j.select(F.col("b").alias("x"), "m").unionByName(j.select(F.col("a").alias("x"), "m"))
        return out.select(F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")) \
                  .filter("u != v").distinct()

    def unchanged(old, new):
        # Both edge sets are duplicate-free: they are equal when no edge is
        # counted once in one set and not in the other.
        tagged = old.withColumn("_s", F.lit(-1)).unionByName(new.withColumn("_s", F.lit(1)))
        return tagged.groupBy("u", "v").agg(F.sum("_s").alias("_s")).filter("_s != 0").isEmpty()

    same = False
    while not same:
        nxt = written(small_star(large_star(e)), "edges")
        same = unchanged(e, nxt)
        e = nxt
    d = both_ways(e)
    return d.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
