"""Named queries over a table store.

Each query is a function ``(spark, root) -> DataFrame`` where ``root`` is a
folder holding the survey tables as ``<root>/<table>.parquet``. The functions
build plans; only size checks and the tables that cut long plans run at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encinar.functions.geo import haversine_m
from encinar.functions.text import (clean_text, day_start_utc, is_decimal_text,
                                    is_whole_number_text, parse_ymd, respell, text_columns,
                                    to_number, utc_date, word_run)
from encinar.operators import spatial as S
from encinar.operators.ordering import global_position, top_k, with_totals
from encinar.operators.quality import filter_specimens, split_review_queue
from encinar.operators.taxonomy import TAX, accepted_taxa, join_taxonomy
from encinar.operators.taxonomy import accepted_names as accepted_names_op
from encinar.operators.versions import latest_versions
from encinar.plans import branches as B
from encinar.profile import OAK_PROFILE
from encinar.sources.tables import WAYPOINT_SCHEMA, read_table, table_path, write_table


class Store:
    """The survey tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def municipality_index(self) -> DataFrame:
        """The border layer's cell index, built once for all branches of a query."""
        if "_muni_index" not in self._tables:
            self._tables["_muni_index"] = B.municipality_index(self.boundaries)
        return self._tables["_muni_index"]


def _audit(s: Store, check: bool = True) -> DataFrame:
    return B.specimen_elevation_audit(s.specimens, s.taxa, check=check)


def specimen_elevation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each preserved specimen's elevation against its species' published range.

    ``inRange`` is 1 inside the range, 2 within one sample deviation of the
    species' own stated elevations, 0 beyond, NULL when undecidable.
    """
    return _audit(Store(spark, root)).select(*B.AUDIT_COLUMNS)


def species_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Preserved specimens per species id and elevation flag (NULL is a group and a value)."""
    a = _audit(Store(spark, root))
    return (a.groupBy("ID_SP", "inRange")
             .agg(F.min("specificEpithet").alias("specificEpithet"),
                  F.count(F.lit(1)).alias("n_records"))
             .select("ID_SP", "specificEpithet", "inRange", "n_records"))




# ---------------------------------------------------------------------------
# Branches and the merged occurrence table
# ---------------------------------------------------------------------------

def _literature(s: Store, check: bool = True, elevation: bool = True) -> DataFrame:
    return B.literature_records(s.literature, s.taxa, s.elevation_cells, s.citations, check=check, elevation=elevation)


def _citizen(s: Store, municipality: bool = True, check: bool = True, elevation: bool = True) -> DataFrame:
    index = s.municipality_index() if municipality else None
    return B.citizen_records(s.observations, s.taxa, s.elevation_cells, s.boundaries,
                             index=index, municipality=municipality, check=check, elevation=elevation)


def _specimens(s: Store, check: bool = True, municipality: bool = True) -> DataFrame:
    index = s.municipality_index() if municipality else None
    return B.specimen_records(_audit(s, check), s.boundaries, s.citations, index=index, municipality=municipality)


def _unified(s: Store, municipality: bool = True) -> DataFrame:
    """The merged table; without ``municipality`` it is for summaries that don't read ``MUNICIPIO``."""
    return B.unified_occurrences([_specimens(s, check=False, municipality=municipality),
                                  _literature(s, check=False, elevation=False),
                                  _citizen(s, municipality, check=False, elevation=False)])


def _preserved(s: Store) -> DataFrame:
    return filter_specimens(text_columns(s.specimens))


def _preserved_with_taxa(s: Store) -> DataFrame:
    return join_taxonomy(_preserved(s), accepted_taxa(s.taxa), [("ID_SP", "ID_SP")])


def _branch_rows(s: Store, check: bool = True) -> DataFrame:
    """Working columns of the three branches, stacked with a ``branch`` label."""
    cols = ["branch", "record_id", "ID_SP", "epithet", "elevation", "min_elev", "max_elev"]
    cols += ["tol", "inRange"] if check else []
    spec = _audit(s, check).withColumn("branch", F.lit("specimens"))
    lit = _literature(s, check)
    cit = _citizen(s, municipality=False, check=check)
    return spec.select(*cols).unionByName(lit.select(*cols)).unionByName(cit.select(*cols))


# Working columns published next to the occurrence layout by the branch queries.
BRANCH_COLUMNS = ["record_id", "ID_SP", "elevation", "min_elev", "max_elev", "mean_elev", "tol",
                  "inRange"]


def _branch_table(df: DataFrame) -> DataFrame:
    return df.select(*[B.conform_column(c) for c in B.OCCURRENCE_COLUMNS], *BRANCH_COLUMNS)


def specimen_records(spark: SparkSession, root: str) -> DataFrame:
    """Preserved specimens in the occurrence layout, followed by their elevation-check columns."""
    return _branch_table(_specimens(Store(spark, root)))


def literature_records(spark: SparkSession, root: str) -> DataFrame:
    """Literature records in the occurrence layout, followed by their elevation-check columns."""
    return _branch_table(_literature(Store(spark, root)))


def citizen_records(spark: SparkSession, root: str) -> DataFrame:
    """Current citizen observations in the occurrence layout, followed by their elevation-check columns."""
    return _branch_table(_citizen(Store(spark, root)))


def unified_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """The merged 22-column occurrence table of specimens, literature and citizen records."""
    return _unified(Store(spark, root))


# ---------------------------------------------------------------------------
# Species summaries
# ---------------------------------------------------------------------------


def _specimen_counts(s: Store) -> DataFrame:
    j = _preserved_with_taxa(s)
    return (j.groupBy("ID_SP", F.col(TAX + "genero").alias("genero"),
                      F.col(TAX + "specificEpithet").alias("specificEpithet"))
             .agg(F.count(F.lit(1)).alias("NUMERO_DE_REGISTROS")))


def rare_species(spark: SparkSession, root: str) -> DataFrame:
    """Species with fewer than five preserved specimens and the share of such species."""
    c = _specimen_counts(Store(spark, root))
    c = with_totals(c, _rare=F.count_if(F.col("NUMERO_DE_REGISTROS") < 5), _all=F.count(F.lit(1)))
    return (c.filter(F.col("NUMERO_DE_REGISTROS") < 5)
             .select("ID_SP", "genero", "specificEpithet", "NUMERO_DE_REGISTROS",
                     (F.col("_rare") * 100.0 / F.col("_all")).alias("rare_share")))


def report_species_chart(spark: SparkSession, root: str) -> DataFrame:
    """Bar-chart data: specimen groups per label with median and total counts, ordered by median."""
    p = OAK_PROFILE
    c = _specimen_counts(Store(spark, root))
    label = F.concat(F.lit(p.genus_abbrev + " "), F.coalesce(F.col("specificEpithet"), F.lit("NA")))
    per = (c.groupBy(label.alias("label"))
            .agg(F.count(F.lit(1)).alias("n_groups"),
                 F.median("NUMERO_DE_REGISTROS").cast("double").alias("median_count"),
                 F.sum("NUMERO_DE_REGISTROS").alias("total")))
    out = global_position(per, [F.col("median_count").asc(), F.col("label").asc()])
    return out.select("label", "n_groups", "median_count", "total", F.col("position").cast("int"))


def report_checklist(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct taxon record among preserved specimens, with the taxon id."""
    p = OAK_PROFILE
    j = _preserved_with_taxa(Store(spark, root))
    return j.select(
        F.col("ID_SP"), F.col(TAX + "genero").alias("GENERO"),
        F.col(TAX + "specificEpithet").alias("ESPECIE"),
        B.paste(F.col(TAX + "author"), F.col(TAX + "yearAuth")).alias("AUTOR"),
        F.lit(p.common_name).alias("NOMBRE_COMUN"),
        F.col(TAX + "ENDEMICIDAD").alias("ENDEMICIDAD"),
        F.col(TAX + "ESTATUS_NOM").alias("ESTATUS_NOM"),
        F.col(TAX + "ESTATUS_IUCN").alias("ESTATUS_IUCN"),
    ).distinct()


def _map_points(s: Store) -> DataFrame:
    p = _preserved(s).withColumn("lon", to_number("decimalLongitude")) \
                     .withColumn("lat", to_number("decimalLatitude"))
    p = S.locate_points(p, s.boundaries, "lon", "lat", attrs=["name"],
                        out_id="_muni_id", out_attrs={"name": "MUNICIPIO"})
    forest = S.filter_land_cover(s.land_cover, "Bosques")
    p = S.locate_points(p, forest, "lon", "lat", out_id="forest_id")
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return p.withColumn("in_forest", F.when(located, F.col("forest_id").isNotNull()))


def report_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Each preserved specimen with its municipality and whether it lies in forest."""
    return _map_points(Store(spark, root)).select("gbifID", "lon", "lat", "MUNICIPIO",
                                                  "in_forest", "forest_id")


def forest_share_by_species(spark: SparkSession, root: str) -> DataFrame:
    """Per species, the share of its located preserved specimens inside forest."""
    s = Store(spark, root)
    pts = _map_points(s).filter(F.col("in_forest").isNotNull())
    j = join_taxonomy(pts, accepted_taxa(s.taxa), [("ID_SP", "ID_SP")])
    out = (j.groupBy(F.col(TAX + "specificEpithet").alias("epithet"))
            .agg(F.count(F.lit(1)).alias("n_located"),
                 F.count_if(F.col("in_forest")).alias("n_forest")))
    return out.withColumn("forest_share", F.col("n_forest") * 100.0 / F.col("n_located"))


def species_accumulation(spark: SparkSession, root: str) -> DataFrame:
    """New and cumulative species by collection year among preserved specimens."""
    s = Store(spark, root)
    t = accepted_taxa(s.taxa).select(F.col("ID_SP").alias("_tid"))
    # A whole number too long for a year is no year either.
    p = _preserved(s).filter(is_whole_number_text("year") & F.col("year").try_cast("int").isNotNull())
    # A semi-join: each specimen counts once even if its id has several taxon rows.
    j = p.join(t, p["ID_SP"] == t["_tid"], "left_semi").withColumn("year", F.col("year").cast("int"))
    per_year = j.groupBy("year").agg(F.count(F.lit(1)).alias("n_records"))
    first = j.groupBy("ID_SP").agg(F.min("year").alias("year")) \
             .groupBy("year").agg(F.count(F.lit(1)).alias("new_species"))
    out = per_year.join(first, "year", "left").fillna(0, ["new_species"])
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return out.select("year", "n_records", "new_species",
                      F.sum("new_species").over(w).alias("cumulative_species"))


def species_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence records and distinct sources per species in each municipality."""
    u = _unified(Store(spark, root))
    return u.groupBy("MUNICIPIO", "GENERO", "ESPECIE").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("FUENTE").alias("n_sources"))


def grid_richness(spark: SparkSession, root: str) -> DataFrame:
    """Species richness and records per 0.1-degree cell of located occurrences."""
    u = _unified(Store(spark, root), municipality=False).filter(F.col("LONGITUD").isNotNull() & F.col("LATITUD").isNotNull())
    return (u.groupBy(F.floor(F.col("LONGITUD") * 10).cast("long").alias("cell_x"),
                      F.floor(F.col("LATITUD") * 10).cast("long").alias("cell_y"))
             .agg(F.count(F.lit(1)).alias("n_records"),
                  F.count_distinct("ESPECIE").alias("n_species"),
                  F.count_distinct("FUENTE").alias("n_sources")))


def source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records, species and publications per source of the merged occurrences."""
    u = _unified(Store(spark, root), municipality=False)
    return u.groupBy("FUENTE").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("GENERO", "ESPECIE").alias("n_species"),
        F.count_distinct("REFERENCIA_APA").alias("n_references"))


def records_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities ranked by their number of merged occurrence records."""
    u = _unified(Store(spark, root))
    c = u.groupBy("MUNICIPIO").agg(F.count(F.lit(1)).alias("n_records"))
    out = global_position(c, [F.col("n_records").desc(), F.col("MUNICIPIO").asc_nulls_last()])
    return out.select("MUNICIPIO", "n_records", F.col("position").cast("int"))


# ---------------------------------------------------------------------------
# Elevation checks
# ---------------------------------------------------------------------------

def flag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per elevation flag value in each branch, undecidable flags left out."""
    rows = _branch_rows(Store(spark, root))
    return (rows.filter(F.col("inRange").isNotNull())
                .groupBy("branch", "inRange").agg(F.count(F.lit(1)).alias("n")))


QUEUE_COLUMNS = ["branch", "record_id", "epithet", "elevation", "min_elev", "max_elev", "tol"]


def elevation_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Records beyond the widened elevation range of their species, for field checks."""
    queue, _ = split_review_queue(_branch_rows(Store(spark, root)))
    return queue.select(*QUEUE_COLUMNS)


def write_review_queue(spark: SparkSession, root: str, out_root: str,
                       queue_name: str = "elevation_review_queue",
                       rest_name: str = "elevation_checked") -> tuple[str, str]:
    """Write the review queue and the remaining records as two tables."""
    rows = _branch_rows(Store(spark, root)).persist()
    try:
        queue, rest = split_review_queue(rows)
        return (write_table(queue.select(*QUEUE_COLUMNS), out_root, queue_name),
                write_table(rest.select(*QUEUE_COLUMNS, "inRange"), out_root, rest_name))
    finally:
        rows.unpersist()


def range_extension_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Species whose recorded elevations reach beyond the published range."""
    rows = _branch_rows(Store(spark, root), check=False).filter(
        F.col("ID_SP").isNotNull() & F.col("elevation").isNotNull() &
        F.col("min_elev").isNotNull() & F.col("max_elev").isNotNull())
    g = rows.groupBy("ID_SP").agg(
        F.min("min_elev").alias("min_elev"), F.max("max_elev").alias("max_elev"),
        F.min("elevation").alias("observed_min"), F.max("elevation").alias("observed_max"),
        F.count_if(F.col("elevation") < F.col("min_elev")).alias("n_below"),
        F.count_if(F.col("elevation") > F.col("max_elev")).alias("n_above"))
    return g.filter((F.col("n_below") + F.col("n_above")) > 0)


def field_verification_plan(spark: SparkSession, root: str) -> DataFrame:
    """Flagged records to verify in the field, most doubtful first.

    Takes the records beyond the widened range (flag 0), each once, and ranks
    them by how many metres they lie outside the published range
    (``excess_m``), then by branch and id. ``priority`` is the position in
    that order.
    """
    queue, _ = split_review_queue(_branch_rows(Store(spark, root)))
    excess = F.greatest(F.col("min_elev") - F.col("elevation"), F.col("elevation") - F.col("max_elev"))
    q = queue.withColumn("excess_m", excess).dropDuplicates(["branch", "record_id"])
    out = global_position(q, [F.col("excess_m").desc_nulls_last(), F.col("branch").asc(),
                              F.col("record_id").asc()], name="priority")
    return out.select("priority", *QUEUE_COLUMNS, "excess_m")


def source_points(s: Store) -> DataFrame:
    """``source, record_id, lon, lat`` of every record of the three sources; citizen ones in their current version."""
    spec = text_columns(s.specimens).select(
        F.lit("specimens").alias("source"), F.col("gbifID").alias("record_id"),
        to_number("decimalLongitude").alias("lon"), to_number("decimalLatitude").alias("lat"))
    lit = text_columns(s.literature).select(
        F.lit("literature").alias("source"), "record_id",
        to_number("LONGITUD").alias("lon"), to_number("LATITUD").alias("lat"))
    cit = latest_versions(s.observations).select(
        F.lit("citizen").alias("source"), F.col("id").alias("record_id"),
        F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    return spec.unionByName(lit).unionByName(cit)


def point_elevations(spark: SparkSession, root: str) -> DataFrame:
    """Ground elevation from the grid for every record of the three sources."""
    s = Store(spark, root)
    g = B.DEFAULT_GRID
    return S.with_grid_value(source_points(s), s.elevation_cells, "lon", "lat", g.origin_lon, g.origin_lat, g.step) \
            .select("source", "record_id", "lon", "lat", "elevation")


def approx_elevation_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate elevation quartiles of citizen records per parsed species."""
    c = _citizen(Store(spark, root), municipality=False, check=False).filter(F.col("elevation").isNotNull() & F.col("ESPECIE").isNotNull())
    q = F.percentile_approx("elevation", [0.25, 0.5, 0.75], 10000)
    out = c.groupBy("ESPECIE").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("ESPECIE", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"),
                      F.col("_q")[2].alias("q3"))


# ---------------------------------------------------------------------------
# Taxonomy
# ---------------------------------------------------------------------------

TAXA_TEXT_COLUMNS = ["ID_SP", "status", "genero", "specificEpithet", "author", "yearAuth",
                     "Limite_altitudinal_min", "Limite_altitudinal_max", "SINONIMIA",
                     "ENDEMICIDAD", "ESTATUS_NOM", "ESTATUS_IUCN", "accepted_id"]


def taxonomy_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The accepted taxonomy as text, numbered by id in text order."""
    t = accepted_taxa(Store(spark, root).taxa).select(*[F.col(c).cast("string") for c in TAXA_TEXT_COLUMNS])
    out = global_position(t, [F.col(c).asc_nulls_last() for c in TAXA_TEXT_COLUMNS])
    return out.select(*TAXA_TEXT_COLUMNS, F.col("position").cast("int"))


def accepted_names(spark: SparkSession, root: str) -> DataFrame:
    """Each literature record's epithet updated to the catalogue's accepted name."""
    s = Store(spark, root)
    lit = text_columns(s.literature).withColumn(
        "epithet", F.coalesce("epiteto_aceptado", "specificEpithet"))
    out = accepted_names_op(lit, s.taxa, "epithet")
    return out.select("record_id", "epithet", "matched_id", "accepted_epithet", "changed")


def taxonomy_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy rows that break or multiply joins: repeated ids, dangling pointers, bad limits."""
    t = text_columns(Store(spark, root).taxa)
    repeated = (t.groupBy("ID_SP").agg(F.count(F.lit(1)).alias("n_rows"))
                 .filter("n_rows > 1").withColumn("problem", F.lit("repeated_id")))
    acc_ids = t.filter(F.col("status") == "ACCEPTED").select(F.col("ID_SP").alias("_aid")).distinct()
    dangling = (t.filter(F.col("accepted_id").isNotNull())
                 .join(acc_ids, F.col("accepted_id") == F.col("_aid"), "left_anti")
                 .groupBy("ID_SP").agg(F.count(F.lit(1)).alias("n_rows"))
                 .withColumn("problem", F.lit("dangling_accepted_id")))
    lo, hi = to_number("Limite_altitudinal_min"), to_number("Limite_altitudinal_max")
    bad = (t.filter((F.col("status") == "ACCEPTED") & (lo.isNull() | hi.isNull() | (lo > hi)))
            .groupBy("ID_SP").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("problem", F.lit("bad_limits")))
    cols = ["ID_SP", "problem", "n_rows"]
    return repeated.select(*cols).unionByName(dangling.select(*cols)).unionByName(bad.select(*cols))


def synonym_closure(spark: SparkSession, root: str) -> DataFrame:
    """Each taxonomy row resolved to its final accepted name by following accepted ids."""
    from encinar.operators.graphs import follow_pointers
    t = text_columns(Store(spark, root).taxa)
    return follow_pointers(t)


# ---------------------------------------------------------------------------
# Specimen export checks
# ---------------------------------------------------------------------------

def basis_of_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Export rows per record type, and whether the herbarium filter keeps them."""
    s = text_columns(Store(spark, root).specimens)
    return (s.groupBy("basisOfRecord").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("kept", F.coalesce(F.col("basisOfRecord") == OAK_PROFILE.specimen_basis,
                                            F.lit(False))))


def duplicate_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Specimen ids delivered more than once, and whether all copies are identical.

    Most specimens come once, so whole rows are not gathered by id. Copies are
    compared by the SHA-256 digest of their cells.
    """
    s = Store(spark, root).specimens
    cells = [F.col(c).cast("string") for c in s.columns]
    # Each text follows its length, so no two different rows spell the same.
    spelt = F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in cells])
    rows = s.select("gbifID", F.unhex(F.sha2(spelt, 256)).alias("_row"))
    per_id = rows.groupBy("gbifID").agg(F.count(F.lit(1)).alias("copies"),
                                        (F.min("_row") == F.max("_row")).alias("identical"))
    return per_id.filter(F.col("copies") > 1)


def catalog_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue numbers shared by two or more distinct specimen ids."""
    s = text_columns(Store(spark, root).specimens).filter(F.col("catalogNumber").isNotNull())
    # Most numbers have one id; lists are built for the others only.
    shared = s.groupBy("catalogNumber").agg(F.min("gbifID").alias("_a"), F.max("gbifID").alias("_b")).filter("_a < _b")
    pairs = s.join(shared.select("catalogNumber"), "catalogNumber", "left_semi").groupBy("catalogNumber", "gbifID").agg(
        F.collect_set("ID_SP").alias("_sp"))
    g = pairs.groupBy("catalogNumber").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sort_array(F.collect_list("gbifID")).alias("ids"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_sp")))).cast("long").alias("n_species"))
    return g.filter(F.col("n_ids") >= 2)


def coordinate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each specimen's coordinates classified as usable or by the problem that blocks them."""
    s = Store(spark, root)
    p = text_columns(s.specimens).select("gbifID", "decimalLongitude", "decimalLatitude")
    p = p.withColumn("lon", to_number("decimalLongitude")).withColumn("lat", to_number("decimalLatitude"))
    p = S.locate_points(p, s.boundaries, "lon", "lat", out_id="_muni")
    lon_t, lat_t = F.col("decimalLongitude"), F.col("decimalLatitude")
    issue = (F.when(lon_t.isNull() | lat_t.isNull(), "missing")
              .when(F.col("lon").isNull() | F.col("lat").isNull(), "unparsable")
              .when((F.abs(F.col("lon")) > 180) | (F.abs(F.col("lat")) > 90), "out_of_range")
              .when(F.col("_muni").isNull(), "outside_area")
              .otherwise("ok"))
    return p.select("gbifID", "lon", "lat", issue.alias("issue"))


def curation_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per source, records still awaiting coordinates and the reviewed share of citizen records."""
    s = Store(spark, root)

    def awaiting(lon, lat):
        return ~(F.coalesce(is_decimal_text(lon), F.lit(False)) &
                 F.coalesce(is_decimal_text(lat), F.lit(False)))

    spec = _preserved(s).agg(F.lit("specimens").alias("branch"), F.count(F.lit(1)).alias("n_records"),
                             F.count_if(awaiting("decimalLongitude", "decimalLatitude")).alias("n_awaiting_coords"),
                             F.lit(None).cast("double").alias("reviewed_share"))
    lit = text_columns(s.literature).agg(
        F.lit("literature").alias("branch"), F.count(F.lit(1)).alias("n_records"),
        F.count_if(awaiting("LONGITUD", "LATITUD")).alias("n_awaiting_coords"),
        F.lit(None).cast("double").alias("reviewed_share"))
    obs = latest_versions(s.observations)
    bad = (F.col("longitude").isNull() | F.col("latitude").isNull() |
           F.isnan("longitude") | F.isnan("latitude"))
    cit = obs.agg(F.lit("citizen").alias("branch"), F.count(F.lit(1)).alias("n_records"),
                  F.count_if(bad).alias("n_awaiting_coords"),
                  F.try_divide(F.count_if(F.col("quality_grade") == "research") * 100.0,
                               F.count(F.lit(1))).alias("reviewed_share"))
    return spec.unionByName(lit).unionByName(cit)


# ---------------------------------------------------------------------------
# Citizen observations
# ---------------------------------------------------------------------------

def observations_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each citizen observation, all columns as stored."""
    return latest_versions(Store(spark, root).observations)


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current observations uploaded more than 365 days after they were made."""
    o = latest_versions(Store(spark, root).observations).filter(F.col("observed_on").isNotNull())
    late = F.unix_micros("created_at") > (day_start_utc("observed_on") + 365 * 86400) * 1_000_000
    return o.filter(late).select(
        "id", "observed_on", "created_at",
        F.datediff(utc_date("created_at"), F.col("observed_on")).cast("int").alias("lag_days"))


def observer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Activity per citizen observer, ranked by number of observations."""
    o = latest_versions(Store(spark, root).observations)
    name = F.regexp_replace(F.trim("scientific_name"), r"\s+", " ")
    g = o.groupBy("user_login").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.count_if(F.col("quality_grade") == "research").alias("n_research"),
        F.count_distinct(F.when(name != "", name)).alias("n_names"),
        F.min("observed_on").alias("first_observed"),
        F.max("observed_on").alias("last_observed"))
    out = global_position(g, [F.col("n_observations").desc(), F.col("user_login").asc()])
    return out.select("user_login", "n_observations", "n_research", "n_names", "first_observed",
                      "last_observed", F.col("position").cast("int"))


def _epithet(name: str = "scientific_name"):
    return respell(word_run(name, 1), OAK_PROFILE.respellings)


def monthly_phenology(spark: SparkSession, root: str) -> DataFrame:
    """Current observations per calendar month for each parsed species, with the month's share."""
    o = latest_versions(Store(spark, root).observations).filter(F.col("observed_on").isNotNull())
    o = o.withColumn("epithet", _epithet()).filter(F.col("epithet").isNotNull())
    g = o.groupBy("epithet", F.month("observed_on").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("epithet")
    return g.withColumn("share", F.col("n") * 100.0 / F.sum("n").over(w))


def approx_observers_per_species(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct observers per parsed species over the full export (HyperLogLog)."""
    o = Store(spark, root).observations.withColumn("epithet", _epithet())
    return (o.filter(F.col("epithet").isNotNull())
             .groupBy("epithet")
             .agg(F.approx_count_distinct("user_login", 0.01).alias("n_observers"),
                  F.count(F.lit(1)).alias("n_rows")))


def observation_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """Genus and epithet parsed from each current observation's name, matched to the taxonomy."""
    s = Store(spark, root)
    o = latest_versions(s.observations).select("id", "scientific_name")
    o = o.withColumn("genero", word_run("scientific_name", 0)).withColumn("epithet", _epithet())
    t = accepted_taxa(s.taxa).groupBy("genero", "specificEpithet").agg(F.min("ID_SP").alias("matched_id"))
    t = t.select(F.col("genero").alias("_g"), F.col("specificEpithet").alias("_e"), "matched_id")
    j = o.join(t, (o["genero"] == t["_g"]) & (o["epithet"] == t["_e"]), "left")
    return j.select("id", "scientific_name", "genero", "epithet", "matched_id")


def point_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """The municipality of every current citizen observation from the border layer."""
    s = Store(spark, root)
    o = latest_versions(s.observations).select("id", "longitude", "latitude")
    o = S.locate_points(o, s.boundaries, "longitude", "latitude", attrs=["name"],
                        out_id="feature_id", out_attrs={"name": "MUNICIPIO"})
    return o.select("id", "feature_id", "MUNICIPIO")


def observation_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Spatial clusters of current observations chained within 250 metres."""
    from encinar.operators.clusters import distance_clusters
    o = latest_versions(Store(spark, root).observations).select("id", "latitude", "longitude")
    o = o.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() &
                 ~F.isnan("latitude") & ~F.isnan("longitude"))
    return distance_clusters(o, "id", "latitude", "longitude", 250.0)


# ---------------------------------------------------------------------------
# Field survey and photos
# ---------------------------------------------------------------------------


def field_site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Survey effort per field site: trees, species, photos and dates covered."""
    ind = Store(spark, root).individuals
    sp = respell(F.lower(F.trim("Nombre_cientifico")), OAK_PROFILE.respellings)
    date = parse_ymd("Fecha_colecta")
    return ind.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_individuals"),
        F.count_distinct(F.when(sp != "", sp)).alias("n_species"),
        F.count("IMG_haz").alias("n_with_photo"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def field_date_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per site, collection dates that parse, that do not, and that are blank."""
    ind = Store(spark, root).individuals
    date = parse_ymd("Fecha_colecta")
    text = F.col("Fecha_colecta")
    return ind.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(date.isNotNull()).alias("n_parsed"),
        F.count_if(text.isNotNull() & date.isNull()).alias("n_unparsed"),
        F.count_if(text.isNull()).alias("n_blank"))


def nearest_waypoint(spark: SparkSession, root: str) -> DataFrame:
    """Each field tree linked to its nearest GPS waypoint."""
    from encinar.operators.nearest import nearest_points
    s = Store(spark, root)
    trees = s.individuals.select("codigo_colecta", "IMG_haz", "Longitud", "Latitud")
    wp = s.waypoints.select("ID", "lat", "lon")
    return nearest_points(trees, "Latitud", "Longitud", wp, "ID", "lat", "lon") \
        .select("codigo_colecta", "IMG_haz", F.col("ID").alias("waypoint_id"), "distance_m")


# ---------------------------------------------------------------------------
# GPS log
# ---------------------------------------------------------------------------

def _track(wp: DataFrame) -> DataFrame:
    pos = global_position(wp, [F.col("time").asc(), F.col("ID").asc()])
    prev = pos.select((F.col("position") + 1).alias("position"), F.col("lat").alias("_plat"),
                      F.col("lon").alias("_plon"), F.col("time").alias("_ptime"))
    j = pos.join(prev, "position", "left")
    return j.withColumn("step_m", F.when(F.col("_plat").isNotNull(),
                                         haversine_m("_plat", "_plon", "lat", "lon")))


def waypoint_track(spark: SparkSession, root: str) -> DataFrame:
    """GPS waypoints in time order with the distance from the previous point."""
    t = _track(spark.read.schema(WAYPOINT_SCHEMA).parquet(table_path(root, "waypoints")))
    return t.select("ID", "time", "lat", "lon", "ele", "name", "position", "step_m")


def daily_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Field days from the GPS log: points, path length and elevation span per UTC day."""
    t = _track(Store(spark, root).waypoints)
    day = utc_date("time")
    same_day = utc_date("_ptime") == day
    return t.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(F.when(same_day, F.col("step_m"))), F.lit(0.0)).alias("track_m"),
        F.min("ele").alias("min_ele"), F.max("ele").alias("max_ele"))


def gps_elevation_check(spark: SparkSession, root: str) -> DataFrame:
    """Each waypoint's recorded elevation against the elevation grid."""
    s = Store(spark, root)
    g = B.DEFAULT_GRID
    w = S.with_grid_value(s.waypoints, s.elevation_cells, "lon", "lat", g.origin_lon, g.origin_lat,
                          g.step, out="grid_elevation")
    return w.select("ID", "ele", "grid_elevation", (F.col("ele") - F.col("grid_elevation")).alias("difference"))


# ---------------------------------------------------------------------------
# Map layers
# ---------------------------------------------------------------------------

# Study envelope of the border download, in Spherical Mercator metres.
STUDY_ENVELOPE = (-11450512.790618, 2246922.5681568, -11010235.507756, 2508031.4567426)


def bbox_features(spark: SparkSession, root: str, envelope=STUDY_ENVELOPE) -> DataFrame:
    """Features of both layers whose extent meets the study envelope."""
    s = Store(spark, root)
    cols = ["layer", "feature_id", "xmin", "ymin", "xmax", "ymax"]
    b = S.filter_bbox(s.boundaries, *envelope).withColumn("layer", F.lit("boundaries"))
    lc = S.filter_bbox(s.land_cover, *envelope).withColumn("layer", F.lit("land_cover"))
    return b.select(*cols).unionByName(lc.select(*cols))


def layer_to_degrees(spark: SparkSession, root: str) -> DataFrame:
    """The municipal border layer reprojected to longitude/latitude degrees."""
    b = Store(spark, root).boundaries
    return b.select("feature_id", "name", F.lit(4326).alias("srid"),
                    S.geometry_to_degrees("geometry").alias("geometry_deg"))


def municipality_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's centroid and enclosing radius, to georeference area records."""
    b = Store(spark, root).boundaries.select("feature_id", "name",
                                             S.geometry_to_degrees("geometry").alias("geometry_deg"))
    return S.centroids(b, "feature_id", "geometry_deg", keep=["name"]) \
            .select("feature_id", "name", "cx", "cy", "radius_m")


# ---------------------------------------------------------------------------
# Streaming upkeep
# ---------------------------------------------------------------------------

def observations_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the observation export into a current-observation table and return that table."""
    from encinar.session import scratch_path
    from encinar.streaming import observations as ST
    path = table_path(root, "observations")
    schema = spark.read.parquet(path).schema
    work = scratch_path(spark, "observations-current")
    q = ST.start_upsert(spark, ST.observation_stream(spark, path, schema),
                        os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return ST.read_current(spark, os.path.join(work, "table"), schema)


def species_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the observation export into running counts per genus and epithet."""
    from encinar.session import scratch_path
    from encinar.streaming import observations as ST
    path = table_path(root, "observations")
    schema = spark.read.parquet(path).schema
    work = scratch_path(spark, "species-counts")
    q = ST.start_counts(spark, ST.observation_stream(spark, path, schema),
                        os.path.join(work, "tables"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return ST.read_counts(spark, os.path.join(work, "tables"))
