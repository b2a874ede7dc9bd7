"""Corpus jobs over a table folder: each applies one operator to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encinar.llm.language_id import fit_languages, identify_languages
from encinar.llm.mixing import add_topics, fit_topics, mix_documents
from encinar.llm.neighbours import fit_router, nearest_vectors, usable_vectors
from encinar.llm.quality import COUNTS, fit_quality, judge_quality
from encinar.llm.repeated_text import remove_repeats
from encinar.llm.sentencepiece import decode_pieces, encode_texts, load_pieces
from encinar.llm.simhash import near_duplicate_groups
from encinar.llm.toxicity import fit_toxicity, score_toxicity
from encinar.llm.url_filter import judge_urls
from encinar.llm.warc import link_revisits, read_archives, write_archives
from encinar.llm.whitening import fit_whitening, whiten_vectors, whole_vectors
from encinar.session import checkpoint_root
from encinar.sources.tables import read_table

TOXIC_FROM = 0.3
HOST_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
PIECE_MODEL = "piece_bpe_32k.model"


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = fit_toxicity(documents, read_table(spark, folder, "labels").filter(~held_out()))
    scored = score_toxicity(documents, machine, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.filter(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "phrase_rate", "accepted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    forest = fit_quality(documents, read_table(spark, folder, "labels").filter(~held_out()))
    return judge_quality(documents, forest, keep=["doc_id"]).select(
        "doc_id", *COUNTS, "base_failed", "kept", "anomaly")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back."""
    pages = link_revisits(read_table(spark, folder, "pages"), "page_id", "html")
    name = F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    first = F.concat(F.lit("urn:page:"), F.col("first_id").cast("string"))
    files = write_archives(
        pages.select(name.alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"),
                     first.alias("refers_to")),
        f"{checkpoint_root(spark)}/pages-{uuid.uuid4().hex}")

    def page(record):
        return F.substring_index(record, ":", -1).try_cast("long")

    return read_archives(files, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document, from raked source, language and topic weights."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    topical = add_topics(documents, fit_topics(documents), keep=["doc_id", "source", "lang"])
    return mix_documents(topical).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def document_pieces(spark: SparkSession, folder: str, model_folder: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they spell its text again.

    The model file lies in ``model_folder``, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    model = load_pieces(os.path.join(model_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_texts(documents, model), model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter("_id % 20 = 0"), fit_router(vectors))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every vector."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    return whiten_vectors(vectors, fit_whitening(vectors), "vec_id")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that stand elsewhere too."""
    cleaned = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
