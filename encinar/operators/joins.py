"""Join helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encinar.session import written


# Largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Largest total weight (for example array entries) of a broadcast side.
BROADCAST_MAX_WEIGHT = 20_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      weight: Column | None = None,
                      max_weight: int = BROADCAST_MAX_WEIGHT) -> DataFrame:
    """Materialise a derived lookup table and broadcast it only when it is small.

    The table is written to the shared folder, so it holds what its sources
    hold now and a lost executor costs nothing, and is then measured. Up to ``max_rows`` rows, and up to
    ``max_weight`` in total of the per-row ``weight`` when one is given (the
    length of an array column, say), it is marked for broadcast and the
    broadcast is built from the written table; beyond that the caller's join stays a
    shuffle join and adaptive execution handles skew.
    """
    table = written(df, "lookup")
    n, w = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.lit(0) if weight is None else weight), F.lit(0))).first()
    return F.broadcast(table) if n <= max_rows and w <= max_weight else table


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """Join condition matching NULL to NULL on each (left, right) column pair."""
    return reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def prefixed(df: DataFrame, prefix: str, keep: list[str] | None = None) -> DataFrame:
    """Rename every column (or those in ``keep``) with ``prefix``, to avoid name clashes."""
    cols = keep if keep is not None else df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])
