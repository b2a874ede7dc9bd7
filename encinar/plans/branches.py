"""The three occurrence branches, their union, and the field-survey table.

Each branch reads its export, joins the accepted taxonomy, obtains an
elevation, flags it against the species' published range and conforms the
rows to the shared 22-column occurrence layout:

* specimens  - herbarium export: stated elevation, tolerance per taxon id
* literature - article records: grid elevation, tolerance per taxon id with
  NULL propagating (one unknown elevation leaves the group undecided)
* citizen    - current citizen observations: grid elevation, name parsed
  from the scientific name, tolerance per parsed epithet

Branch frames keep their working columns (``record_id``, ``ID_SP``,
``epithet``, ``elevation``, ``min_elev``, ``max_elev``, ``mean_elev``,
``tol``, ``inRange``) next to the conformed ones; ``conform`` picks the
occurrence layout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encinar.functions.text import (clean_text, date_to_text, number_to_text, parse_ymd, paste,
                                    respell, scrub_partial_dates, text_columns, to_number,
                                    word_run)
from encinar.operators.quality import elevation_flag, filter_specimens, with_group_stats
from encinar.operators.spatial import locate_points, polygon_index, with_grid_value
from encinar.operators.taxonomy import TAX, accepted_taxa, join_taxonomy, with_limits
from encinar.operators.versions import latest_versions
from encinar.profile import OAK_PROFILE, TaxonProfile
from encinar.schemas import FIELD_COLUMNS, OCCURRENCE_COLUMNS


class GridSpec:
    """Geometry of an elevation grid: lower-left corner and cell size in degrees."""

    def __init__(self, origin_lon: float = -102.3, origin_lat: float = 19.7, step: float = 0.01):
        self.origin_lon, self.origin_lat, self.step = origin_lon, origin_lat, step


DEFAULT_GRID = GridSpec()


def _citations(citations: DataFrame) -> DataFrame:
    c = text_columns(citations)
    return c.select(F.col("ID_referencia").alias("_ref_id"), "FUENTE", "REFERENCIA_APA")


def _with_citation(df: DataFrame, citations: DataFrame) -> DataFrame:
    c = _citations(citations)
    return df.join(c, df["ID_referencia"].eqNullSafe(c["_ref_id"]), "left").drop("_ref_id")


def _taxon_columns(p: TaxonProfile) -> dict:
    return {
        "AUTOR": paste(F.col(TAX + "author"), F.col(TAX + "yearAuth")),
        "SINONIMIA": F.col(TAX + "SINONIMIA"),
        "ENDEMICIDAD": F.col(TAX + "ENDEMICIDAD"),
        "ESTATUS_IUCN": F.col(TAX + "ESTATUS_IUCN"),
        "ESTATUS_NOM": F.lit(p.default_nom_status),
        "NOMBRE_COMUN": F.lit(p.common_name),
        "PHYLUM": F.lit(p.phylum), "CLASE": F.lit(p.clase),
        "ORDEN": F.lit(p.orden), "FAMILIA": F.lit(p.familia),
        "OBSERVACIONES": F.lit(None).cast("string"),
    }


def with_elevation_check(df: DataFrame, keys: list[str], skip_null: bool = True) -> DataFrame:
    """Add the elevation mean and deviation per group, and each record's elevation flag."""
    df = with_group_stats(df, keys, "elevation", skip_null=skip_null)
    return df.withColumn("inRange", elevation_flag("elevation", "min_elev", "max_elev", "tol"))


def specimen_elevation_audit(specimens: DataFrame, taxa: DataFrame, profile: TaxonProfile = OAK_PROFILE,
                             check: bool = True) -> DataFrame:
    """Preserved specimens with their accepted taxon and elevation flag.

    Text is trimmed, the herbarium filter keeps ``basisOfRecord`` equal to the
    profile's value, taxa join on ``ID_SP`` with NULL matching NULL, and the
    tolerance is the sample deviation of stated elevations per ``ID_SP``.
    Without ``check``, here and in the other branches, the statistics and the
    flag are left out, which saves a pass over the records.
    """
    s = filter_specimens(text_columns(specimens), profile.specimen_basis)
    j = join_taxonomy(s, accepted_taxa(taxa), [("ID_SP", "ID_SP")])
    j = with_limits(j).withColumn("elevation", to_number("elevation_y"))
    j = with_elevation_check(j, ["ID_SP"]) if check else j
    return (j.withColumn("specificEpithet", F.col(TAX + "specificEpithet"))
             .withColumn("record_id", F.col("gbifID"))
             .withColumn("epithet", F.col(TAX + "specificEpithet")))


AUDIT_COLUMNS = ["gbifID", "ID_SP", "specificEpithet", "elevation", "min_elev", "max_elev",
                 "mean_elev", "tol", "inRange"]


def municipality_index(boundaries: DataFrame) -> DataFrame:
    """Cell index of the municipal border layer, carrying the municipality name."""
    return polygon_index(boundaries, attrs=["name"])


def _with_municipality(df: DataFrame, boundaries: DataFrame | None, lon: str, lat: str,
                       index: DataFrame | None) -> DataFrame:
    return locate_points(df, boundaries, lon, lat, attrs=["name"], out_id="_muni_id",
                         out_attrs={"name": "MUNICIPIO"}, index=index)


def specimen_records(audit: DataFrame, boundaries: DataFrame | None, citations: DataFrame,
                     profile: TaxonProfile = OAK_PROFILE,
                     index: DataFrame | None = None, municipality: bool = True) -> DataFrame:
    """Herbarium branch in the occurrence layout; municipality from the border layer.

    ``index`` may carry a ``municipality_index`` shared with other branches.
    With ``municipality`` off, the lookup is left out and ``MUNICIPIO`` is NULL.
    """
    df = (audit.withColumn("LONGITUD", to_number("decimalLongitude"))
               .withColumn("LATITUD", to_number("decimalLatitude")))
    df = (_with_municipality(df, boundaries, "LONGITUD", "LATITUD", index) if municipality
          else df.withColumn("MUNICIPIO", F.lit(None).cast("string")))
    df = _with_citation(df, citations)
    return df.withColumns({
        **_taxon_columns(profile),
        "GENERO": F.col(TAX + "genero"),
        "ESPECIE": F.col(TAX + "specificEpithet"),
        "PRECISION": F.col("coordinateUncertaintyInMeters"),
        "FECHA DE REGISTRO": paste("day", "month", "year", sep="/"),
        "TIPO_DE_REGISTRO": F.col("basisOfRecord"),
        "branch": F.lit("specimens"),
    })


def literature_records(literature: DataFrame, taxa: DataFrame, grid: DataFrame,
                       citations: DataFrame, profile: TaxonProfile = OAK_PROFILE,
                       grid_spec: GridSpec = DEFAULT_GRID, check: bool = True,
                       elevation: bool = True) -> DataFrame:
    """Literature branch: rows with a longitude, accepted epithet preferred, grid elevation.

    The tolerance groups rows by the joined taxon id without skipping NULL
    elevations, so a group with one unknown elevation has no tolerance.
    With ``elevation`` off, here and in the citizen branch, the grid is not
    joined and neither elevation nor flag is added.
    """
    lit = text_columns(literature).filter(F.col("LONGITUD").isNotNull())
    lit = (lit.withColumn("epithet", F.coalesce("epiteto_aceptado", "specificEpithet"))
              .withColumn("LONGITUD", to_number("LONGITUD"))
              .withColumn("LATITUD", to_number("LATITUD")))
    j = join_taxonomy(lit, accepted_taxa(taxa), [("genero", "genero"), ("epithet", "specificEpithet")])
    j = with_limits(j).withColumn("ID_SP", F.col(TAX + "ID_SP"))
    if elevation:
        j = with_grid_value(j, grid, "LONGITUD", "LATITUD", grid_spec.origin_lon,
                            grid_spec.origin_lat, grid_spec.step)
        j = with_elevation_check(j, ["ID_SP"], skip_null=False) if check else j
    j = _with_citation(j, citations)
    return j.withColumns({
        **_taxon_columns(profile),
        "GENERO": F.col("genero"),
        "ESPECIE": F.col("epithet"),
        "FECHA DE REGISTRO": F.col("FECHA_DE_REGISTRO"),
        "TIPO_DE_REGISTRO": F.lit(profile.literature_record_type),
        "branch": F.lit("literature"),
    })


def name_parts(df: DataFrame, name: str = "scientific_name",
               profile: TaxonProfile = OAK_PROFILE) -> DataFrame:
    """Genus and epithet as the first two runs of letters or digits; epithet respelled."""
    return (df.withColumn("genero", word_run(name, 0))
              .withColumn("epithet", respell(word_run(name, 1), profile.respellings)))


def citizen_records(observations: DataFrame, taxa: DataFrame, grid: DataFrame,
                    boundaries: DataFrame | None, profile: TaxonProfile = OAK_PROFILE,
                    grid_spec: GridSpec = DEFAULT_GRID, latest: bool = True,
                    index: DataFrame | None = None, municipality: bool = True,
                    check: bool = True, elevation: bool = True) -> DataFrame:
    """Citizen branch over the current version of each observation.

    Names without an epithet are dropped; the tolerance groups rows by the
    parsed epithet, skipping unknown elevations. The municipality is looked
    up after the statistics, which do not need it, so the job that computes
    them skips the point-in-polygon test. With ``municipality`` off the
    lookup is left out and ``MUNICIPIO`` is NULL.
    """
    obs = latest_versions(observations) if latest else observations
    obs = text_columns(obs)
    obs = name_parts(obs, "scientific_name", profile).filter(F.col("epithet").isNotNull())
    if elevation:
        obs = with_grid_value(obs, grid, "longitude", "latitude", grid_spec.origin_lon,
                              grid_spec.origin_lat, grid_spec.step)
    j = join_taxonomy(obs, accepted_taxa(taxa), [("genero", "genero"), ("epithet", "specificEpithet")])
    j = with_limits(j).withColumn("ID_SP", F.col(TAX + "ID_SP"))
    j = with_elevation_check(j, ["epithet"]) if check and elevation else j
    j = (_with_municipality(j, boundaries, "longitude", "latitude", index) if municipality
         else j.withColumn("MUNICIPIO", F.lit(None).cast("string")))
    fecha = date_to_text("observed_on")
    citation = paste(F.lit(profile.citation_prefix), fecha, F.lit(profile.citation_middle),
                     F.col("url"), F.lit(profile.citation_suffix))
    return j.withColumns({
        **_taxon_columns(profile),
        "record_id": F.col("id"),
        "FUENTE": F.lit(profile.citizen_source),
        "GENERO": F.col("genero"),
        "ESPECIE": F.col("epithet"),
        "LOCALIDAD": F.col("place_guess"),
        "LONGITUD": F.col("longitude"),
        "LATITUD": F.col("latitude"),
        "PRECISION": number_to_text("positional_accuracy"),
        "FECHA DE REGISTRO": fecha,
        "TIPO_DE_REGISTRO": F.lit(profile.citizen_record_type),
        "REFERENCIA_APA": citation,
        "branch": F.lit("citizen"),
    })


_OCCURRENCE_TYPES = {"LONGITUD": "double", "LATITUD": "double"}


def conform_column(name: str) -> F.Column:
    """One occurrence-layout column with its published type."""
    return F.col(f"`{name}`").cast(_OCCURRENCE_TYPES.get(name, "string")).alias(name)


def conform(df: DataFrame, columns: list[str] = OCCURRENCE_COLUMNS) -> DataFrame:
    """Pick the occurrence layout, with explicit types so the union agrees."""
    return df.select(*[conform_column(c) for c in columns])


def unified_occurrences(branches: list[DataFrame]) -> DataFrame:
    """Union of the conformed branches; dates missing a part are blanked."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [conform(b) for b in branches])
    return merged.withColumn("FECHA DE REGISTRO", scrub_partial_dates(F.col("`FECHA DE REGISTRO`")))


def field_records(individuals: DataFrame, taxa: DataFrame,
                  profile: TaxonProfile = OAK_PROFILE) -> DataFrame:
    """Field-survey table: one row per identified tree, in the 20-column field layout.

    The epithet is respelled and looked up by epithet alone; trees without a
    name are dropped; the collection date is parsed from leading y-m-d digits.
    """
    ind = text_columns(individuals)
    ind = ind.withColumn("Nombre_cientifico", respell(F.col("Nombre_cientifico"), profile.respellings))
    j = join_taxonomy(ind, accepted_taxa(taxa), [("Nombre_cientifico", "specificEpithet")])
    j = j.filter(F.col("Nombre_cientifico").isNotNull())
    out = j.select(
        F.lit(profile.field_source).alias("FUENTE"),
        F.lit(profile.phylum).alias("PHYLUM"), F.lit(profile.clase).alias("CLASE"),
        F.lit(profile.orden).alias("ORDEN"), F.lit(profile.familia).alias("FAMILIA"),
        F.lit(profile.genus).alias("GENERO"),
        F.col("Nombre_cientifico").alias("ESPECIE"),
        F.col("Municipio").alias("MUNICIPIO"), F.col("Localidad").alias("LOCALIDAD"),
        F.col("Longitud").cast("double").alias("LONGITUD"),
        F.col("Latitud").cast("double").alias("LATITUD"),
        F.col("Prec_horizontal").cast("double").alias("PRECISIÓN"),
        parse_ymd("Fecha_colecta").alias("FECHA DE REGISTRO"),
        F.lit(profile.field_record_type).alias("TIPO DE REGISTRO"),
        F.col(TAX + "ENDEMICIDAD").alias("ENDEMICIDAD"),
        F.col(TAX + "ESTATUS_NOM").alias("ESTATUS NOM"),
        F.col(TAX + "ESTATUS_IUCN").alias("ESTATUS IUCN"),
        F.col("IMG_haz").alias("FOTOGRAFIA"),
        F.lit("").alias("REFERENCIA"), F.lit("").alias("OBSERVACIONES"),
        F.col("codigo_colecta"), F.col("site"),
    )
    return out.select(*[F.col(f"`{c}`") for c in FIELD_COLUMNS], "codigo_colecta", "site")


def clean_id(c) -> F.Column:
    return clean_text(c)
