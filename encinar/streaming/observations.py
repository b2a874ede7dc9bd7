"""Streaming upkeep of current citizen observations and of species counts.

The observation export is read as a file stream (any order, any batching).
Every micro-batch is merged by id into a table that keeps, per id, the
version with the greatest ``updated_at`` seen so far. The table is split
into id-range slices, and a batch reads and rewrites only the slices holding
its ids. Structured Streaming's checkpoint records which input files each
batch consumed, so a stopped job restarts where it left off. Replayed
batches are recognised by their batch id and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from encinar.functions.text import respell, word_run
from encinar.operators.versions import latest_versions
from encinar.profile import OAK_PROFILE, TaxonProfile
from encinar.session import file_system
from encinar.streaming.versioned import SlicedTable, VersionedTable


def _touched(table: SlicedTable, rows: DataFrame) -> list[int]:
    """The slice numbers a batch falls in: at most one value per slice reaches the driver."""
    return [r[0] for r in rows.select(table.slice_of().alias("_s")).distinct().collect()]


def upsert_batch(table: SlicedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch into the current-observation table (idempotent per batch id).

    Only the slices holding the batch's ids are read, merged and rewritten.
    The first batch meets an empty table, so its newest versions are written as they are.
    """
    last = table.committed()
    if last is not None and batch_id <= last:
        return
    incoming = latest_versions(batch).persist()
    try:
        touched = _touched(table, incoming)
        current = table.read(batch.schema, slices=touched)
        merged = incoming if last is None else latest_versions(current.unionByName(incoming))
        table.write(merged, batch_id)
        table.commit(batch_id, touched)
    finally:
        incoming.unpersist()


def start_upsert(spark: SparkSession, source: DataFrame, target_root: str, checkpoint: str,
                 trigger: dict | None = None):
    """Start the merge of a streaming observation source into ``target_root``."""
    table = SlicedTable(spark, target_root)
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: upsert_batch(table, df, bid))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_current(spark: SparkSession, target_root: str, schema) -> DataFrame:
    return SlicedTable(spark, target_root).read(schema)


GROUP_SCHEMA = StructType([
    StructField("genero", StringType()),
    StructField("epithet", StringType()),
    StructField("n_observations", LongType()),
])


def _groups(df: DataFrame, profile: TaxonProfile) -> DataFrame:
    return (df.withColumn("genero", word_run("scientific_name", 0))
              .withColumn("epithet", respell(word_run("scientific_name", 1), profile.respellings)))


def count_batch(state: SlicedTable, counts: VersionedTable, batch: DataFrame,
                batch_id: int, profile: TaxonProfile = OAK_PROFILE) -> None:
    """Fold one batch into the per-id state and the per-(genus, epithet) counts.

    Each id whose newest version changes moves one unit from its old group
    to its new one; groups that reach zero disappear. The per-id state is
    sliced by id, and only the slices of the batch's ids are read and
    rewritten; the counts table holds one row per group and is rewritten whole.
    """
    last = counts.committed()
    if last is not None and batch_id <= last:
        return
    incoming = _groups(latest_versions(batch), profile).select("id", "updated_at", "genero", "epithet")
    incoming = incoming.persist()
    try:
        _count_batch(state, counts, incoming, batch_id, last)
    finally:
        incoming.unpersist()


def _count_batch(state, counts, incoming, batch_id, last) -> None:
    state_schema = incoming.schema
    touched = _touched(state, incoming)
    # The counts marker commits both tables: state is read at the same version.
    old = state.read(state_schema, version=last, slices=touched)
    o = old.select(F.col("id").alias("_oid"), F.col("updated_at").alias("_ou"), F.col("genero").alias("_og"),
                   F.col("epithet").alias("_oe"))
    j = incoming.join(o, F.col("id").eqNullSafe(F.col("_oid")), "left")
    newer = F.col("_ou").isNull() | (F.col("updated_at") > F.col("_ou"))
    moved = j.filter(newer)
    plus = moved.select("genero", "epithet", F.lit(1).cast("long").alias("d"))
    minus = moved.filter(F.col("_ou").isNotNull()).select(
        F.col("_og").alias("genero"), F.col("_oe").alias("epithet"), F.lit(-1).cast("long").alias("d"))
    current = counts.read(GROUP_SCHEMA).select("genero", "epithet",
                                                      F.col("n_observations").alias("d"))
    new_counts = (current.unionByName(plus).unionByName(minus)
                  .groupBy("genero", "epithet").agg(F.sum("d").alias("n_observations"))
                  .filter(F.col("n_observations") != 0))
    new_state = latest_versions(old.unionByName(incoming), "id", "updated_at")
    state.write(new_state, batch_id)
    state.commit(batch_id, touched, base=last)
    counts.write(new_counts, batch_id)
    counts.commit(batch_id)


def start_counts(spark: SparkSession, source: DataFrame, root: str, checkpoint: str,
                 trigger: dict | None = None, profile: TaxonProfile = OAK_PROFILE):
    """Start the running species counts of a streaming observation source under ``root``."""
    state, counts = _count_tables(spark, root)
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: count_batch(state, counts, df, bid, profile))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _count_tables(spark: SparkSession, root: str) -> tuple[SlicedTable, VersionedTable]:
    return SlicedTable(spark, f"{root}/state"), VersionedTable(spark, f"{root}/counts")


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    return _count_tables(spark, root)[1].read(GROUP_SCHEMA)


def observation_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """The observation export under ``path`` (a folder, or one Parquet file) as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    store, where = file_system(spark, path)
    if store.isFile(where):
        reader = reader.option("pathGlobFilter", where.getName())
        path = where.getParent().toString()
    return reader.parquet(path)
