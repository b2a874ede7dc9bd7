"""Prepare a document corpus for training: five stages, each written before the next begins.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``sf_dir``
is the table folder, from which the stages read their labels.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encinar.llm.language_id import fit_languages, identify_languages
from encinar.llm.mixing import add_topics, fit_topics, mix_documents
from encinar.llm.quality import fit_quality, judge_quality
from encinar.llm.queries import PIECE_MODEL, held_out
from encinar.llm.sentencepiece import encode_texts, load_pieces
from encinar.llm.simhash import near_duplicate_groups
from encinar.session import checkpoint_root, written
from encinar.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, and set ``lang`` of the others to the language found."""
    found = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return found.filter("accepted").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the base rule or stand out by their rule statistics."""
    forest = fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return judge_quality(docs, forest).filter("kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Ids can be NULL or repeated, so rows are numbered; the numbers are written
    because Spark may number rows anew each time it reads them.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicate_groups(rows.select(key.alias("_key"), "text"), "_key")
    first = groups.filter("_key = component_id").select("_key._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights."""
    return mix_documents(add_topics(docs, fit_topics(docs))).filter("sampled").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids; the model lies in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
