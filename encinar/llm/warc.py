"""WARC archives: writing records, and reading them back in splits.

Every record is a gzip member of its own, so reading can start anywhere. A
task gets a byte range, looks for the gzip magic number in it, and takes a
candidate for a record only if what it unpacks to begins like a WARC header.
It owns the records that start inside its range and reads the last one to its
end, wherever that is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encinar.llm.text_batches import whole_text_blocks
from encinar.session import checkpoint_root

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
_HEADER_PROBE = 1 << 10  # packed bytes from which a candidate's first header line is unpacked
_READ = 1 << 20


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    clean = "".join(c for c in uri if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Target-URI: {clean}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> dict:
    """Fields of an unpacked record; a revisit has no payload but the length it refers to."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = block[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if revisit:
        size = next(int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri", ""),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": size if revisit else len(payload),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "payload": None if revisit else payload}


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, uri, payload, refers_to`` as one archive per task.

    The file names are random, and only the returned files, ``path, bytes``,
    belong to the archive: what a failed or repeated task leaves is not
    listed. NULL URIs and payloads are written as empty.
    """
    fields = ["record_id", "uri", "payload", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]):
        out, size, path = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for block in whole_text_blocks(batch, "payload"):
                for row in zip(*(block.column(c) for c in fields)):
                    name, uri, payload, refers_to = (v.as_py() for v in row)
                    payload = (payload or "").encode()
                    packed = pack_record(name or "", uri or "", payload, payload_digest(payload), refers_to)
                    if out is None:
                        store, place = _store(path)
                        store.create_dir(place.rpartition("/")[0], recursive=True)
                        out = store.open_output_stream(place, compression=None)
                    out.write(packed)
                    size += len(packed)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    checkpoint_root(records.sparkSession)
    return records.select(*fields).mapInArrow(run, "path string, bytes long").checkpoint(eager=True)


def records_in(source, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records of an open file that start in bytes ``start`` to ``end`` (excluded)."""
    def read(at: int, size: int) -> bytes:
        source.seek(at)
        return source.read(size)

    at, held, held_at = start, b"", start
    while at < end:
        if at + len(MAGIC) > held_at + len(held) or at < held_at:
            held, held_at = read(at, _READ + len(MAGIC)), at
        found = held.find(MAGIC, at - held_at)
        if found < 0:
            if len(held) < _READ:
                return
            at = held_at + len(held) - len(MAGIC) + 1
            continue
        at = held_at + found
        if at >= end:
            return
        if found + _HEADER_PROBE > len(held):
            held, held_at, found = read(at, _READ + len(MAGIC)), at, 0
        if not _starts_record(held[found:found + _HEADER_PROBE]):
            at += 1
            continue
        unpacker, parts, piece, after = zlib.decompressobj(wbits=31), [], held[found:], held_at + len(held)
        while True:
            parts.append(unpacker.decompress(piece))
            if unpacker.eof:
                break
            piece = read(after, _READ)
            if not piece:
                raise EOFError(f"the record at byte {at} is cut off")
            after += len(piece)
        at = after - len(unpacker.unused_data)
        yield b"".join(parts)


def _starts_record(packed: bytes) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(packed, 64).startswith(b"WARC/")
    except zlib.error:
        return False


def read_archives(files: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the files ``path, bytes``, split into ranges of ``split_bytes``.

    Returns ``record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest`` and, if asked for, ``payload`` (NULL for revisits).
    """
    begin = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes)))
    ranges = files.select("path", begin.alias("start"), "bytes")
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names += ["payload"] if with_payload else []
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, place = _store(row["path"])
                with store.open_input_file(place) as source:
                    rows, held = [], 0
                    for raw in records_in(source, row["start"], min(row["start"] + split_bytes, row["bytes"])):
                        rows.append(parse_record(raw))
                        held += len(raw)
                        if held > _READ * 4:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spark_kinds = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'binary' if n == 'payload' else 'string'}" for n in names)
    # Ranges are tiny rows: without a number, adaptive execution would put them all into one task.
    splits = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return ranges.repartition(int(splits), "path", "start").mapInArrow(run, spark_kinds)


def link_revisits(pages: DataFrame, id_col: str, payload: str, at_least: int = 0) -> DataFrame:
    """Add ``first_id``: the smallest id with an equal payload, NULL for that row itself.

    Payloads under ``at_least`` bytes are not compared; NULL ones count as
    empty. Only hashes are grouped, never payloads. A row without an id is
    never a revisit nor referred to. Rows that repeat an id are judged each by
    its own payload.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    hashed = pages.filter(F.octet_length(text) >= at_least).select(F.col(id_col).alias("_id"), F.sha1(text).alias("_sha1"))
    firsts = (hashed.groupBy("_sha1").agg(F.min("_id").alias("first_id"), F.max("_id").alias("_last"))
              .filter("first_id < _last").drop("_last"))
    later = hashed.join(firsts, "_sha1").filter("_id > first_id").select("_id", "_sha1", "first_id").distinct()
    same = (pages[id_col] == later["_id"]) & (F.sha1(text) == later["_sha1"])
    return pages.join(later, same, "left").drop("_id", "_sha1")
