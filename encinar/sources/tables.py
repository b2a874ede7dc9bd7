"""Table sources and sinks.

A table store is a folder holding one dataset per table, ``<root>/<name>.parquet``.
Spreadsheet exports may also arrive as CSV; those are read as trimmed text,
the way the sheets were typed by hand.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from encinar.functions.text import text_columns


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the store with its stored types."""
    return spark.read.parquet(table_path(root, name))


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with every text cell trimmed and empty cells read as NULL."""
    return text_columns(read_table(spark, root, name))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV sheet read entirely as text; cells are trimmed and blanks are NULL."""
    df = (spark.read.option("header", True)
          .option("ignoreLeadingWhiteSpace", True)
          .option("ignoreTrailingWhiteSpace", True)
          .option("inferSchema", False)
          .option("encoding", "UTF-8")
          .csv(path))
    return text_columns(df)


def read_sites(spark: SparkSession, paths: dict[str, str], reader=None) -> DataFrame:
    """The same sheet from several field sites, stacked by column name.

    ``paths`` maps a site code to its sheet; the code is kept in ``site``.
    Every site sheet must have the same columns.
    """
    reader = reader or (lambda p: read_text_csv(spark, p))
    frames = [reader(p).withColumn("site", F.lit(code)) for code, p in paths.items()]
    return reduce(DataFrame.unionByName, frames)


WAYPOINT_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("ele", DoubleType()),
    StructField("time", TimestampType()),
    StructField("magvar", DoubleType()),
    StructField("name", StringType()),
])


def read_waypoints_csv(spark: SparkSession, path: str) -> DataFrame:
    """A GPS waypoint export (``ID,lat,lon,ele,time,magvar,name``) with its explicit schema.

    Times are ISO-8601 in UTC (``2024-03-21T18:34:43Z``). Names keep inner spaces.
    """
    return (spark.read.schema(WAYPOINT_SCHEMA)
            .option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the table ``name`` under ``root``, replacing an earlier one."""
    if not name:
        raise ValueError("a table name is required")
    if "/" in name or name in (".", ".."):
        raise ValueError(f"not a table name: {name!r}")
    path = os.path.join(root, f"{name}.{fmt}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def publish_table(df: DataFrame, targets: list[tuple[str, str]], fmt: str = "parquet") -> list[str]:
    """Write one result to several stores, computing it once."""
    cached = df.persist()
    try:
        return [write_table(cached, root, name, fmt) for root, name in targets]
    finally:
        cached.unpersist()
