"""Vectorised work on the texts of a DataFrame, in Arrow batches.

A text column arrives as one byte array with an offset per text. The helpers
here find its words and hash any of its substrings with a few array
operations, so no text is copied and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

# Words are runs of anything but space, tab, newline, \v, \f and \r.
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text (one more than texts).

    NULL texts have no bytes.
    """
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def whole_text_blocks(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    _, offsets = text_bytes(batch.column(text))
    row, rows = 0, batch.num_rows
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield batch.slice(row, end - row)
        row = end


def add_text_columns(df: DataFrame, text: str, compute: Callable, outputs: StructType,
                     keep: list[str] | None = None, raw: bool = True) -> DataFrame:
    """Add columns computed from a text column, block by block.

    ``compute(data, offsets)`` gets the texts as ``text_bytes`` returns them
    and gives one array per field of ``outputs``. If ``raw`` is false, it gets
    the Arrow array of the texts instead. ``keep`` names the input
    columns to return (default: all); one that has the name of an output is
    replaced by it.
    """
    names = outputs.names
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    schema = StructType([df.schema[c] for c in kept] + list(outputs.fields))

    def run(batches):
        for batch in batches:
            for block in whole_text_blocks(batch, text):
                column = block.column(text)
                made = compute(*text_bytes(column)) if raw else compute(column)
                arrays = [a if isinstance(a, pa.Array) else pa.array(a) for a in made]
                yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + arrays, kept + names)

    return df.select(*dict.fromkeys([text, *kept])).mapInArrow(run, schema)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (one more than texts)."""
    word = ~_SEPARATOR[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    tails = offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = word[heads]
    ends[tails] = word[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class SubstringHashes:
    """Hashes of any substrings of ``data``, from one running sum over its bytes.

    Equal substrings have equal 64-bit hashes wherever they stand. With
    ``fold``, A-Z count as a-z.
    """

    def __init__(self, data: np.ndarray, fold: bool = False):
        n = len(data)
        codes = (_FOLDED_CODES if fold else _BYTE_CODES)[data]
        codes *= self._powers(_BASE, n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes, out=self._sums[1:])
        self._shift = self._powers(_INVERSE, n + 1)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out, out=out)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._shift[starts])


def sums_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values from each text's first item to the next text's."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])
