"""Record quality: elevation range checks and flag summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encinar.operators.joins import bounded_broadcast, null_safe_on

SPECIMEN_BASIS = "PRESERVED_SPECIMEN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elevation_flag(elevation, min_elev, max_elev, tolerance) -> Column:
    """1 inside the published range, 2 inside the range widened by ``tolerance``, 0 beyond.

    Bounds are inclusive. A test that cannot be decided (a NULL part) gives
    NULL, following SQL three-valued logic.
    """
    e, lo, hi, tol = _col(elevation), _col(min_elev), _col(max_elev), _col(tolerance)
    inside = (e >= lo) & (e <= hi)
    widened = (e >= lo - tol) & (e <= hi + tol)
    return (F.when(inside, 1)
             .when(~inside & widened, 2)
             .when(~inside & ~widened, 0)
             .cast("int"))


def filter_specimens(df: DataFrame, basis: str = SPECIMEN_BASIS) -> DataFrame:
    """Herbarium records only: ``basisOfRecord`` equal to ``basis`` (case matters, NULL dropped)."""
    return df.filter(F.col("basisOfRecord") == basis)


def with_group_stats(df: DataFrame, keys: list[str], value: str, skip_null: bool = True,
                     mean_col: str = "mean_elev", sd_col: str = "tol") -> DataFrame:
    """Add the group mean and sample deviation of ``value`` to every row.

    Groups are the distinct ``keys`` (NULL forms a group). With
    ``skip_null`` NULL values are ignored; without it a single NULL makes
    both statistics NULL for the whole group. A group with fewer than two
    values has a NULL deviation.

    The statistics are a partial-aggregated ``groupBy`` joined back on the
    keys, so a species holding a large share of the rows does not end up in
    one task the way a window partition would.
    """
    stats = df.groupBy(*keys).agg(
        F.avg(value).alias(mean_col),
        F.stddev_samp(value).alias(sd_col),
        F.count(value).alias("_n_values"),
        F.count(F.lit(1)).alias("_n_rows"),
    )
    if not skip_null:
        complete = F.col("_n_values") == F.col("_n_rows")
        stats = stats.select(*keys, F.when(complete, F.col(mean_col)).alias(mean_col),
                             F.when(complete, F.col(sd_col)).alias(sd_col))
    else:
        stats = stats.select(*keys, mean_col, sd_col)
    side = stats.select(*[F.col(k).alias("_k_" + k) for k in keys], mean_col, sd_col)
    side = bounded_broadcast(side)
    cond = null_safe_on(df, side, [(k, "_k_" + k) for k in keys])
    return df.join(side, cond, "left").drop(*["_k_" + k for k in keys])


def flag_counts(df: DataFrame, flag: str = "inRange") -> DataFrame:
    """Rows per flag value, NULL flags left out."""
    return df.filter(F.col(flag).isNotNull()).groupBy(flag).agg(F.count(F.lit(1)).alias("n"))


def split_review_queue(df: DataFrame, flag: str = "inRange") -> tuple[DataFrame, DataFrame]:
    """(queue, rest): rows flagged 0, beyond the widened range, and all other rows."""
    beyond = F.col(flag).eqNullSafe(F.lit(0))
    return df.filter(beyond), df.filter(~beyond)
