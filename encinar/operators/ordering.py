"""Ordering operators that stay distributed: global positions, totals and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encinar.session import checkpoint_root

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted, tagged with their partition
    and offset inside it, and written to the checkpoint folder so the layout
    is fixed. A per-partition row count (one row per partition) then gives
    each partition its starting position. ``order`` should be a total order;
    rows tied on it get distinct but arbitrary positions.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1
    return out.withColumn(name, pos).drop("_mid", "_part", "_offset")


def with_totals(df: DataFrame, **aggs: Column) -> DataFrame:
    """Attach whole-table aggregates (one value per name) to every row.

    The aggregates form a single row, attached by a broadcast equi-join on a
    constant key; no row moves.
    """
    totals = df.agg(*[a.alias(n) for n, a in aggs.items()]).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").drop("_one")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (a take-ordered plan)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
