"""Versioned exports: keep the newest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns as stored.

    Rows equal in key and version must be equal in every column, so exact
    repeats collapse. The maximum is taken over a struct led by the version,
    which Spark aggregates partially on the map side: a key with many
    versions never lands whole in one task.
    """
    others = [c for c in df.columns if c not in (key, version)]
    newest = df.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return newest.select(key, *[F.col("_v")[c].alias(c) for c in [version] + others]) \
                 .select(*df.columns)
