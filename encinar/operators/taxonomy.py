"""Taxonomy lookups: accepted names, joins by id or by name, synonym resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encinar.functions.text import text_columns, to_number
from encinar.operators.joins import null_safe_on

TAXON_COLUMNS = ["ID_SP", "status", "genero", "specificEpithet", "author", "yearAuth",
                 "Limite_altitudinal_min", "Limite_altitudinal_max", "SINONIMIA",
                 "ENDEMICIDAD", "ESTATUS_NOM", "ESTATUS_IUCN", "accepted_id"]

# Prefix of taxonomy columns after a join, so they never clash with record columns.
TAX = "tax_"


def accepted_taxa(taxa: DataFrame) -> DataFrame:
    """Taxonomy rows with status exactly ``ACCEPTED``, as trimmed text."""
    return text_columns(taxa).filter(F.col("status") == "ACCEPTED")


def _tax_side(taxa: DataFrame) -> DataFrame:
    cols = [c for c in TAXON_COLUMNS if c in taxa.columns]
    return taxa.select(*[F.col(c).alias(TAX + c) for c in cols])


def join_taxonomy(records: DataFrame, taxa: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Left-join taxonomy rows on (record column, taxonomy column) pairs, NULL matching NULL.

    Taxonomy columns come out prefixed with ``tax_``. Repeated taxonomy keys
    multiply rows, as a plain left join does.
    """
    side = _tax_side(taxa)
    cond = null_safe_on(records, side, [(lc, TAX + rc) for lc, rc in pairs])
    return records.join(side, cond, "left")


def with_limits(df: DataFrame) -> DataFrame:
    """Published elevation limits of the joined taxon as numbers."""
    return (df.withColumn("min_elev", to_number(F.col(TAX + "Limite_altitudinal_min")))
              .withColumn("max_elev", to_number(F.col(TAX + "Limite_altitudinal_max"))))


def status_rank(status) -> F.Column:
    """Preference among taxonomy rows sharing a key: accepted, then synonym, then others."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "ACCEPTED", 0).when(s == "SYNONYM", 1).otherwise(2)


def preferred_by_key(taxa: DataFrame, key: str) -> DataFrame:
    """One taxonomy row per ``key``: accepted first, then synonym, then others, then lowest id.

    The taxonomy sheet is a small dimension, so the window is cheap.
    """
    order = [status_rank("status"), to_number("ID_SP").asc_nulls_last(), F.col("ID_SP").asc_nulls_last()]
    # Rows that are still tied differ elsewhere; their other columns make the choice the same in every run.
    order += [F.col(c).asc_nulls_last() for c in sorted(taxa.columns) if c not in ("ID_SP", key)]
    w = Window.partitionBy(key).orderBy(*order)
    return (taxa.filter(F.col(key).isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .filter("_rank = 1").drop("_rank"))


def accepted_names(records: DataFrame, taxa: DataFrame, epithet_col: str = "epithet") -> DataFrame:
    """Replace each record's epithet by the accepted name of the catalogue.

    The epithet is matched exactly to a taxonomy row (accepted preferred);
    that row's ``accepted_id`` points to the accepted row whose epithet is
    used. Without a match, or with a dangling pointer, the epithet stays.
    Adds ``matched_id``, ``accepted_epithet`` and ``changed``.
    """
    t = text_columns(taxa)
    best = preferred_by_key(t, "specificEpithet").select(
        F.col("specificEpithet").alias("_m_epithet"),
        F.col("ID_SP").alias("matched_id"),
        F.col("accepted_id").alias("_m_accepted_id"))
    accepted = (t.filter(F.col("status") == "ACCEPTED")
                 .select(F.col("ID_SP").alias("_a_id"), F.col("specificEpithet").alias("_a_epithet")))
    # Several accepted rows may share an id; one epithet per id keeps row counts.
    accepted = accepted.groupBy("_a_id").agg(F.min("_a_epithet").alias("_a_epithet"))
    out = (records.join(best, records[epithet_col] == best["_m_epithet"], "left")
                  .join(accepted, F.col("_m_accepted_id") == F.col("_a_id"), "left"))
    acc = F.coalesce(F.col("_a_epithet"), F.col(epithet_col))
    return (out.withColumn("accepted_epithet", acc)
               .withColumn("changed", F.coalesce(~acc.eqNullSafe(F.col(epithet_col)), F.lit(False)))
               .drop("_m_epithet", "_m_accepted_id", "_a_id", "_a_epithet"))
