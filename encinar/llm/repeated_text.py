"""Remove passages that stand in more than one place of a corpus, found by suffix sorting.

Lee et al. ("Deduplicating training data makes language models better", ACL
2022) remove every string of some length that occurs twice, found in one
suffix array of the whole corpus. Here the corpus is dealt to many suffix
arrays, so that all places of a string are in the same one: every string of
``length`` bytes has an anchor, the substring of a third of that length
with the smallest hash, and goes where its anchor goes (Schleimer et al., "Winnowing",
SIGMOD 2003). Strings in a row with one anchor travel as one run. Runs whose
anchor occurs once hold nothing repeated and stay at home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from encinar.llm.suffix_sort import repeated_places
from encinar.llm.text_batches import SubstringHashes, text_bytes, whole_text_blocks
from encinar.operators.joins import bounded_broadcast
from encinar.session import written

# Bytes whose hashes are in memory at once; longer texts are worked through in pieces.
_PIECE = 1 << 21
_PLACE_BITS = np.uint64(22)
# Bytes of runs for one suffix array, and runs of one anchor beyond which it is split up.
SHARD_BYTES = 1 << 20
CROWD = 4_000
# What may be sent whole to every task.
_ROWS, _WEIGHT = 1_000_000, 4_000_000


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings of ``length`` bytes that share an anchor of ``anchor`` bytes.

    Yields arrays of each run's first place, number of strings, hash of the
    anchor and hash of all its bytes. The anchor depends on the string alone.
    """
    width = length - anchor + 1
    for begin in range(0, len(data) - length + 1, _PIECE):
        part = data[begin:begin + _PIECE + length - 1]
        strings, hashes = len(part) - length + 1, SubstringHashes(part)
        places = np.arange(len(part) - anchor + 1)
        anchors = hashes.of(places, places + anchor)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        ranked = (anchors >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
        rows = np.append(ranked, np.full(-len(ranked) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
        upto = np.minimum.accumulate(rows, axis=1).ravel()
        onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        chosen = np.minimum(onward[:strings], upto[width - 1:width - 1 + strings]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
        whole = np.ones(strings + 1, bool)  # strings that lie in one text
        whole[-1] = False
        for end in offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, begin + len(part), "left")] - begin:
            whole[max(end - length + 1, 0):end] = False
        heads = whole[:-1] & np.append(True, ~whole[:-2] | (chosen[1:] != chosen[:-1]))
        tails = whole[:-1] & np.append(~whole[1:-1] | (chosen[1:] != chosen[:-1]), True)
        first, last = np.flatnonzero(heads), np.flatnonzero(tails)
        if len(first):
            yield first + begin, last - first + 1, anchors[chosen[first].astype(np.int64)], hashes.of(first, last + length)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """``_text`` (its digest), ``start``, ``strings``, ``anchor``, ``content`` of all runs."""
    names = ["_text", "start", "strings", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in whole_text_blocks(batch, "text"):
                data, offsets = text_bytes(block.column("text"))
                for first, strings, anchor, content in anchored_runs(data, offsets, length, length // 3):
                    row = np.searchsorted(offsets, first, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [block.column("_text").take(pa.array(row)), pa.array(first - offsets[row]), pa.array(strings),
                         pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], names)

    return texts.mapInArrow(run, "_text binary, start long, strings long, anchor long, content long")


def _cut_runs(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``anchor, content, copies, bytes`` of the wanted runs, cut from their texts.

    Every copy of a text could give them; a task takes each text once.
    """
    lists = wanted.groupBy("_text").agg(F.collect_list(F.struct("start", "strings", "anchor", "content", "copies")).alias("_wanted"))
    lists = bounded_broadcast(lists, _ROWS, F.size("_wanted"), _WEIGHT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for i, digest in enumerate(batch.column("_text").to_pylist()):
                if digest not in seen:
                    seen.add(digest)
                    data = batch.column("text")[i].as_buffer()
                    rows = batch.column("_wanted")[i].values
                    start, strings = (rows.field(f).to_numpy() for f in ("start", "strings"))
                    cut = [data[a:b].to_pybytes() for a, b in zip(start.tolist(), (start + strings + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays([*(rows.field(f) for f in ("anchor", "content", "copies")), pa.array(cut, pa.binary())],
                                                     ["anchor", "content", "copies", "bytes"])

    cut = texts.join(lists, "_text").select("_text", "text", "_wanted").mapInArrow(
        run, "anchor long, content long, copies long, bytes binary")
    return cut.dropDuplicates(["anchor", "content"])


def _spans(flags: np.ndarray) -> list[dict]:
    """Runs of true values as offsets from, to (excluded)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"from": int(a), "to": int(b)} for a, b in zip(edges[::2], edges[1::2])]


_FOUND = "anchor long, content long, spans array<struct<from: long, to: long>>"


def _sort_shards(cut: DataFrame, length: int, shards: int) -> DataFrame:
    """The strings of each run that also start elsewhere, by one suffix array per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        runs = rows["bytes"].to_pylist()
        repeated, at, spans = repeated_places(runs, length), 0, []
        for text, copies in zip(runs, rows["copies"].to_pylist()):
            flags = repeated[at:at + len(text) - length + 1]
            spans.append(_spans(np.ones_like(flags) if copies > 1 else flags))
            at += len(text) + 1
        out = pa.table({"anchor": rows["anchor"], "content": rows["content"],
                        "spans": pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))})
        yield from out.to_batches()

    return cut.repartition(shards, "anchor").mapInArrow(run, _FOUND)


def _split_crowds(cut: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different runs: one key per string spreads them over all tasks.

    A string's key is a pair of hashes, counted before anything is sent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("bytes")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                first = np.arange(len(data) - length + 1)
                hashes, other = SubstringHashes(data), SubstringHashes(data ^ 0x55)
                column = {c: pa.array(np.full(len(first), batch.column(c)[i].as_py())) for c in ("anchor", "content", "copies")}
                yield pa.RecordBatch.from_pydict(column | {
                    "from": first, "key1": hashes.of(first, first + length).view(np.int64),
                    "key2": other.of(first, first + length).view(np.int64)})

    strings = written(cut.mapInArrow(run, "anchor long, content long, copies long, `from` long, key1 long, key2 long"), "strings")
    repeated = strings.groupBy("key1", "key2").agg(F.sum("copies").alias("_n")).filter("_n > 1").drop("_n")
    found = strings.join(bounded_broadcast(repeated, _ROWS), ["key1", "key2"], "left_semi")
    span = F.struct(F.col("from"), (F.col("from") + 1).alias("to"))
    return found.groupBy("anchor", "content").agg(F.collect_list(span).alias("spans"))


def _merge_spans(lists: DataFrame) -> DataFrame:
    """Join overlapping and touching spans of each text, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for spans in batch.column("removed"):
                a, b = (spans.values.field(f).to_numpy() for f in ("from", "to"))
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order])
                new = np.append(True, a[1:] > b[:-1])
                merged.append([{"from": int(x), "to": int(y)} for x, y in zip(a[new], b[np.append(new[1:], True)])])
            yield pa.RecordBatch.from_arrays([batch.column("_text"), pa.array(merged, batch.schema.field("removed").type)],
                                             ["_text", "removed"])

    return lists.select("_text", "removed").mapInArrow(run, "_text binary, removed array<struct<from: long, to: long>>")


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """``_text, removed``: the bytes of each text covered by strings of ``length`` bytes that start elsewhere too.

    ``texts`` has a row per document: ``_text`` (a digest of the text) and
    ``text``. Texts without such a string are left out.
    """
    # Runs are found twice, which costs less than keeping those of all texts.
    runs = _runs(texts, length)
    shared = bounded_broadcast(runs.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor"))
    runs = written(runs.join(shared, "anchor", "left_semi").groupBy("_text", "start", "strings", "anchor", "content")
                   .agg(F.count(F.lit(1)).alias("copies")), "shared-runs")
    # All runs of an anchor are equal, or a suffix array has to tell what they share.
    differ = bounded_broadcast(runs.groupBy("anchor").agg((F.min("content") != F.max("content")).alias("_differ"))
                               .filter("_differ").select("anchor"))
    mixed = runs.join(differ, "anchor", "left_semi").groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("_text", "start", "strings")).alias("_at"))
    mixed = written(mixed.select("anchor", "content", "copies", "_at.*"), "mixed-runs")
    crowds = bounded_broadcast(mixed.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"), _ROWS)
    size = mixed.agg(F.sum(F.col("strings") + length)).first()[0] or 0
    cut = written(_cut_runs(texts, mixed, length), "cut-runs")
    found = _sort_shards(cut.join(crowds, "anchor", "left_anti"), length, size // SHARD_BYTES + 1) \
        .unionByName(_split_crowds(cut.join(crowds, "anchor", "left_semi"), length))
    found = bounded_broadcast(found.filter(F.size("spans") > 0), _ROWS, F.size("spans"), _WEIGHT)
    part = runs.join(found, ["anchor", "content"]).select("_text", "start", F.explode("spans").alias("_s"))
    places = part.select("_text", (F.col("start") + F.col("_s.from")).alias("from"), (F.col("start") + F.col("_s.to")).alias("to"))
    places = places.unionByName(runs.join(differ, "anchor", "left_anti").select("_text", F.col("start").alias("from"),
                                                                (F.col("start") + F.col("strings")).alias("to")))
    covered = F.struct("from", (F.col("to") + (length - 1)).alias("to"))
    return _merge_spans(places.groupBy("_text").agg(F.collect_list(covered).alias("removed")))


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 200, keep: list[str] | None = None) -> DataFrame:
    """Take every passage of at least ``length`` bytes that stands in several places out of the documents.

    Texts are UTF-8 bytes and judged as they are given: a byte goes if a
    string of ``length`` bytes over it also starts anywhere else, in the same
    document or another, and all places lose it. No string runs over the end
    of a document. Adds ``n_bytes``, ``removed`` (spans of bytes from, to) and
    ``kept``, the remaining bytes; a cut can fall inside a character, so they
    are binary. A NULL text counts as empty. ``keep`` names the input columns
    to return (default: all); those with a name of the new ones are replaced.
    """
    added = ["n_bytes", "removed", "kept"]
    kept = [c for c in (documents.columns if keep is None else keep) if c not in added]
    value = F.coalesce(F.col(text), F.lit(""))
    spans = repeated_spans(documents.select(F.unhex(F.md5(value)).alias("_text"), value.alias("text"))
                           .filter(F.octet_length("text") >= length), length)
    rows = documents.select(*kept, value.alias("_value"), F.unhex(F.md5(value)).alias("_text")) \
        .join(bounded_broadcast(spans, _ROWS, F.size("removed"), _WEIGHT), "_text", "left")
    fields = StructType([documents.schema[c] for c in kept] + [StructField("n_bytes", LongType()),
                        StructField("removed", spans.schema["removed"].dataType), StructField("kept", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in whole_text_blocks(batch, "_value"):
                data, offsets = text_bytes(block.column("_value"))
                removed, rest = [spans or [] for spans in block.column("removed").to_pylist()], []
                for a, b, spans in zip(offsets.tolist(), offsets[1:].tolist(), removed):
                    cuts = [a, *(a + edge for s in spans for edge in (s["from"], s["to"])), b]
                    rest.append(b"".join(data[x:y].tobytes() for x, y in zip(cuts[::2], cuts[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in kept), pa.array(np.diff(offsets)),
                     pa.array(removed, block.schema.field("removed").type), pa.array(rest, pa.binary())], fields.names)

    return rows.select(*kept, "_value", "removed").mapInArrow(run, fields)
