"""Named queries that plan field work: forest and its records, and places where species could grow.

Like those of ``queries``, each is a function ``(spark, root) -> DataFrame``
over the survey tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encinar.functions.geo import grid_cell, mercator_lat, mercator_lon
from encinar.functions.text import to_number
from encinar.operators import spatial as S
from encinar.operators.overlay import covered_areas
from encinar.operators.taxonomy import accepted_taxa
from encinar.plans.branches import DEFAULT_GRID
from encinar.plans.monitoring import RANGE_RADIUS_KM, species_positions
from encinar.plans.queries import Store, source_points
from encinar.session import written

# Metres of elevation in one class; cells meet only species whose limits touch their class.
ELEVATION_CLASS_M = 100
LOWEST_M, HIGHEST_M = -500.0, 9000.0


def _equal_area(geometry: str = "geometry") -> Column:
    """Spherical Mercator metres to kilometres in an equal-area plane."""
    def place(v: Column) -> Column:
        return F.array(F.lit(RANGE_RADIUS_KM) * F.radians(mercator_lon(v[0])),
                       F.lit(RANGE_RADIUS_KM) * F.sin(F.radians(mercator_lat(v[1]))))

    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, place)))


def _in_forest(points: DataFrame, s: Store) -> DataFrame:
    """Points (lon, lat) that lie in forest and in a municipality, with ``feature_id`` and ``MUNICIPIO`` of the latter."""
    wooded = S.locate_points(points, S.filter_land_cover(s.land_cover), "lon", "lat", out_id="_forest")
    found = S.locate_points(wooded.filter("_forest IS NOT NULL").drop("_forest"), s.boundaries, "lon", "lat",
                            attrs=["name"], out_attrs={"name": "MUNICIPIO"})
    return found.filter("feature_id IS NOT NULL")


def forest_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Area and forest area of each municipality, and how many records come from its forest.

    Much forest with few records shows where the survey has gaps.
    """
    s = Store(spark, root)
    zones = s.boundaries.select("feature_id", _equal_area().alias("geometry"))
    forest = S.filter_land_cover(s.land_cover).select("feature_id", _equal_area().alias("geometry"))
    records = _in_forest(source_points(s), s).select("feature_id", "source", "record_id").distinct()
    counts = records.groupBy("feature_id").agg(F.count(F.lit(1)).alias("n_records"))
    names = s.boundaries.select("feature_id", F.col("name").alias("MUNICIPIO"))
    out = names.join(covered_areas(zones, forest), "feature_id", "left").join(counts, "feature_id", "left")
    return out.select("feature_id", "MUNICIPIO", F.coalesce("area", F.lit(0.0)).alias("area_km2"),
                      F.coalesce("covered", F.lit(0.0)).alias("forest_km2"),
                      F.coalesce("n_records", F.lit(0)).alias("n_records"))


def potential_habitat(spark: SparkSession, root: str) -> DataFrame:
    """Forest cells within each species' elevation limits, per municipality, and how many have a record of it.

    A cell is one of the elevation grid, judged by its centre. Municipalities
    with many suitable cells and few recorded ones are worth a field trip.
    """
    s, g = Store(spark, root), DEFAULT_GRID

    def centre(cell: str, origin: float) -> Column:
        return F.lit(origin) + F.lit(g.step) * (F.col(cell) + 0.5)

    def elevation_class(metres: str) -> Column:
        # All beyond the lowest and highest class belongs to these, so limits far beyond make no more classes.
        return F.floor(F.greatest(F.lit(LOWEST_M), F.least(F.lit(HIGHEST_M), metres)) / ELEVATION_CLASS_M)

    cells = s.elevation_cells.filter("elevation IS NOT NULL").distinct().withColumns(
        {"lon": centre("cell_x", g.origin_lon), "lat": centre("cell_y", g.origin_lat)})
    cells = written(_in_forest(cells, s).select("cell_x", "cell_y", "elevation", "feature_id", "MUNICIPIO"), "forest-cells")
    limits = accepted_taxa(s.taxa).select(
        "specificEpithet", to_number("Limite_altitudinal_min").alias("low"), to_number("Limite_altitudinal_max").alias("high"))
    limits = limits.filter("specificEpithet IS NOT NULL AND low <= high").distinct()
    limits = limits.withColumn("_class", F.explode(F.sequence(elevation_class("low"), elevation_class("high"))))
    suitable = cells.withColumn("_class", elevation_class("elevation")).join(limits, "_class").filter("elevation BETWEEN low AND high")
    suitable = suitable.select("specificEpithet", "feature_id", "MUNICIPIO", "cell_x", "cell_y").distinct()
    recorded = species_positions(s).select(
        "specificEpithet", grid_cell("lon", g.origin_lon, g.step).alias("cell_x"),
        grid_cell("lat", g.origin_lat, g.step).alias("cell_y"), F.lit(1).alias("_recorded")).distinct()
    return suitable.join(recorded, ["specificEpithet", "cell_x", "cell_y"], "left").groupBy(
        "specificEpithet", "feature_id", "MUNICIPIO").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("_recorded").alias("n_recorded"))
