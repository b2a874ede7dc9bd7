"""SentencePiece encoding of each distinct word, by the method of the model's type.

The pieces of a word depend only on the word, so each batch encodes its
distinct new words. The scores of a BPE model are merge ranks: neighbouring
pieces are joined in their order. Those of a unigram model are summed, and one
Viterbi search serves words that share a beginning: the best score at a
position depends only on what stands before it, so in sorted order the scores
of the beginning shared with the word before stay as they are.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from encinar.llm.text_batches import add_text_columns

MARK = "▁"  # stands for a space
# Words whose pieces a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
_RUNS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


@dataclass
class PieceModel:
    """Pieces of a model file: their ids and scores, and how to spell each id."""

    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    unknown: int
    unknown_score: float
    longest: int
    spellings: list[bytes]
    merges: bool  # scores are merge ranks (BPE), not to be summed (unigram)


def load_pieces(path: str) -> PieceModel:
    """Read a BPE or unigram model whose pieces never hold a space after another character."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
    if kind not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError("neither a BPE nor a unigram model")
    scores, byte_ids, spellings = {}, [-1] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            spellings.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unused(i):
            spellings.append(b"")
        elif model.is_unknown(i):
            spellings.append(" ⁇ ".encode())
        else:
            scores[piece] = (model.get_score(i), i)
            spellings.append(piece.replace(MARK, " ").encode())
    if any(MARK in p.lstrip(MARK) for p in scores):
        raise ValueError("a piece of this model spans words")
    return PieceModel(scores, byte_ids, model.unk_id(), min(s for s, _ in scores.values()) - 10,
                      max(map(len, scores)), spellings, kind == TrainerSpec.BPE)


def encode_words(model: PieceModel, words: list[str]) -> list[list[int]]:
    """Piece ids of each word, its mark put before it. ``words`` must be sorted."""
    return [_merge(model, MARK + w) for w in words] if model.merges else _search(model, words)


def _merge(model: PieceModel, word: str) -> list[int]:
    """Join the neighbours that make the best-ranked piece, the first of equals, until none make one."""
    known, size = model.scores, len(word)
    parts = list(word)  # a joined piece stands at its first character; the places it took over are empty
    before, after = list(range(-1, size)), list(range(1, size + 1))
    joins = [(-known[pair][0], i, pair) for i in range(size - 1) if (pair := word[i:i + 2]) in known]
    heapq.heapify(joins)
    while joins:
        _, i, joined = heapq.heappop(joins)
        taken = after[i]
        if not parts[i] or taken == size or parts[i] + parts[taken] != joined:
            continue  # one of the two has been joined to another since
        parts[i], parts[taken] = joined, ""
        right, left = after[taken], before[i]
        after[i], before[right] = right, i
        if right < size and (pair := joined + parts[right]) in known:
            heapq.heappush(joins, (-known[pair][0], i, pair))
        if left >= 0 and (pair := parts[left] + joined) in known:
            heapq.heappush(joins, (-known[pair][0], left, pair))
    ids = []
    for part in filter(None, parts):
        if part in known:
            ids.append(known[part][1])
        else:
            ids.extend(_spell(model, part))
    return ids


def _search(model: PieceModel, words: list[str]) -> list[list[int]]:
    """Piece ids with the greatest sum of scores."""
    known, longest, spare = model.scores, model.longest, model.unknown_score
    best, back = [0.0], [(0, -1)]  # for each position: score of the best pieces up to it; the last piece
    before, out = "", []
    for word in words:
        word = MARK + word
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del best[shared + 1:], back[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, last = -np.inf, None
            if word[end - 1] not in known:
                top, last = best[end - 1] + spare, (end - 1, -1)
            for start in range(end - longest if end > longest else 0, end):
                piece = known.get(word[start:end])
                if piece is not None and best[start] + piece[0] > top:
                    top, last = best[start] + piece[0], (start, piece[1])
            best.append(top)
            back.append(last)
        ids, end = [], len(word)
        while end:
            start, piece = back[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend(_spell(model, word[start:end])[::-1])
            end = start
        out.append(ids[::-1])
        before = word
    return out


def _spell(model: PieceModel, character: str) -> list[int]:
    """Ids of a character that is no piece: its bytes, if the model has them."""
    ids = [model.byte_ids[b] for b in character.encode()]
    return [model.unknown] if -1 in ids else ids


def marked_words(text: str) -> list[str]:
    """Words of a text, less the mark that starts each; further spaces before a word stay on it."""
    if not text:
        return []
    if "  " not in text and MARK not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [w[1:] for w in _RUNS.findall(MARK + text.replace(" ", MARK))]


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all items of runs that begin at ``starts``."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class _Encoder:
    """Pieces of the words that a task has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self):
        self.row: dict[str, int] = {}
        self.starts, self.sizes, self.pieces = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str | None]) -> pa.Array:
        split = [marked_words(t) for t in texts]
        words = [w for s in split for w in s]
        if len(self.row) > REMEMBERED_WORDS:
            self.forget()
        new = sorted(set(words).difference(self.row))
        found = encode_words(self.model, new)
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.pieces) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pieces = np.concatenate([self.pieces, np.fromiter((i for f in found for i in f), np.int32, sizes.sum())])

        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        ends = np.concatenate([[0], np.cumsum(self.sizes[rows])])
        bounds = ends[np.cumsum([0, *map(len, split)])].astype(np.int32)
        values = self.pieces[_ragged(self.starts[rows], self.sizes[rows])]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, pa.int32()),
                                        mask=pa.array([t is None for t in texts]))


def encode_texts(documents: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids",
                 keep: list[str] | None = None) -> DataFrame:
    """Add the piece ids of every whole text, as the model's own library gives them.

    A NULL text has NULL ids, an empty one none. Characters that are no piece
    are spelled in byte pieces, or are the unknown piece if the model has none.
    An input column named like ``ids`` is replaced.
    """
    output = StructType([StructField(ids, ArrayType(IntegerType()))])
    encoder: list[_Encoder] = []

    def compute(column):
        if not encoder:
            encoder.append(_Encoder(model))
        return [encoder[0].encode(column.to_pylist())]

    return add_text_columns(documents, text, compute, output, keep, raw=False)


def decode_pieces(pieces: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "decoded",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the text that piece ids spell; NULL for NULL ids.

    Ids outside the model, and NULL ones, spell nothing. Byte pieces that form
    no UTF-8 become replacement characters. An input column named like
    ``text`` is replaced.
    """
    kept = [c for c in (pieces.columns if keep is None else keep) if c != text]
    schema = StructType([pieces.schema[c] for c in kept] + [StructField(text, StringType())])
    spelled = np.frombuffer(b"".join(model.spellings), np.uint8)
    sizes = np.array([*map(len, model.spellings), 0])
    starts = np.cumsum(sizes) - sizes

    def decode(column: pa.Array) -> pa.Array:
        values = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        values = np.where((values >= 0) & (values < len(sizes) - 1), values, len(sizes) - 1)
        counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[values])])[np.concatenate([[0], np.cumsum(counts)])]
        raw = spelled[_ragged(starts[values], sizes[values])].tobytes()
        texts = [raw[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 512):
                part = batch.slice(row, 512)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [decode(part.column(ids))],
                                                 schema.names)

    return pieces.select(*dict.fromkeys([ids, *kept])).mapInArrow(run, schema)
