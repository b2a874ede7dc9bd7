"""Map layers: features with attributes and multipolygon geometry.

Geometry is ``array<array<array<array<double>>>>``: polygons, then rings
(outer first, then holes), then vertices, then ``[x, y]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))

_GEOJSON_GEOMETRY = StructType([
    StructField("type", StringType()),
    StructField("coordinates", StringType()),
])


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A layer stored as Parquet, or as line-delimited GeoJSON features.

    GeoJSON features carry ``properties`` and a Polygon or MultiPolygon
    ``geometry``; a Polygon is wrapped as a one-part MultiPolygon.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "geojsonl":
        raise ValueError(f"unknown layer format {fmt!r}")
    raw = spark.read.text(path)
    props = F.get_json_object("value", "$.properties")
    gtype = F.get_json_object("value", "$.geometry.type")
    coords = F.get_json_object("value", "$.geometry.coordinates")
    multi = F.from_json(coords, GEOMETRY_TYPE)
    single = F.from_json(coords, ArrayType(ArrayType(ArrayType(DoubleType()))))
    return raw.select(
        F.from_json(props, "map<string,string>").alias("properties"),
        F.when(gtype == "Polygon", F.array(single)).otherwise(multi).alias("geometry"),
    )


def assign_srid(df: DataFrame, srid: int) -> DataFrame:
    """Label a layer's coordinate system without moving it (900913 is 3857)."""
    return df.withColumn("srid", F.lit(3857 if srid == 900913 else srid))
