"""Language identification by cross-parsing entropy.

Each language is a suffix automaton of some labelled text. A text is parsed
into the longest phrases that the automaton knows; the fewer phrases it needs,
each worth the logarithm of the learned text's length, the closer it is to
that language (Ziv and Merhav, "A measure of relative entropy between
individual sequences with application to universal classification", 1993).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from encinar.llm.text_batches import add_text_columns

UNDETERMINED = "und"
# Texts are parsed in stretches of this many bytes, side by side.
STRETCH = 128

_OUTPUTS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                       StructField("phrase_rate", DoubleType()), StructField("accepted", BooleanType())])


@dataclass
class LanguageModel:
    """Per language: its phrase table and what one phrase costs in bits.

    ``codes`` maps a byte to a column of the tables. An entry is the next
    state, or the bitwise complement of the next state where a new phrase
    starts.
    """

    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    phrase_bits: np.ndarray


def suffix_automaton(sequence: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that knows every substring (state 0 is the start)."""
    nexts, links, lengths, last = [{}], [-1], [0], 0
    for c in sequence:
        state = len(nexts)
        nexts.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        p = last
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = state
            p = links[p]
        if p >= 0:
            q = nexts[p][c]
            if lengths[q] > lengths[p] + 1:
                clone = len(nexts)
                nexts.append(dict(nexts[q]))
                links.append(links[q])
                lengths.append(lengths[p] + 1)
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = clone
                    p = links[p]
                links[q] = clone
                q = clone
            links[state] = q
        last = state
    return nexts


def _phrase_table(sequence: list[int], width: int) -> np.ndarray:
    nexts = suffix_automaton(sequence)
    start = np.zeros(width, np.int32)
    start[list(nexts[0])] = list(nexts[0].values())
    table = np.tile(~start, (len(nexts), 1))
    for state, follow in enumerate(nexts[1:], 1):
        table[state, list(follow)] = list(follow.values())
    return table.ravel()


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang",
                  rows_per_language: int = 24, bytes_per_language: int = 24_000) -> LanguageModel:
    """Learn one automaton per non-NULL ``lang`` value from a bounded sample.

    At most ``rows_per_language`` texts per language are read, chosen by a
    hash of the text among those of 200 to 5,000 characters, or among the
    others where there are none; ``bytes_per_language`` bounds the automaton.
    """
    usable = documents.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    size = F.length(text)
    best = Window.partitionBy(lang).orderBy("_far", "_order", "_text")
    rows = (usable.select(F.col(lang).alias("_lang"), F.substring(text, 1, bytes_per_language).alias("_text"),
                          (~size.between(200, 5000)).alias("_far"), F.xxhash64(text).alias("_order"))
            .withColumnRenamed("_lang", lang)
            .withColumn("_rank", F.row_number().over(best))
            .filter(F.col("_rank") <= rows_per_language).collect())
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: r["_rank"]):
        samples.setdefault(row[lang], []).append(row["_text"])
    learned = {k: np.frombuffer("\n".join(v).encode()[:bytes_per_language], np.uint8)
               for k, v in sorted(samples.items())}

    # Every byte outside words is one code; so is any byte that no language has.
    codes = np.zeros(256, np.uint8)
    letters = [b for b in range(256) if chr(b).islower() and b < 128 or b >= 128]
    seen = sorted({int(b) for t in learned.values() for b in np.unique(t)} | set(range(97, 123)))
    kept = [b for b in letters if b in seen]
    codes[kept] = np.arange(2, len(kept) + 2)
    codes[[b for b in letters if b not in seen]] = 1
    codes[65:91] = codes[97:123]
    width = len(kept) + 2
    return LanguageModel(
        list(learned), codes,
        [_phrase_table(codes[t].tolist(), width) for t in learned.values()],
        np.array([np.log2(len(t) + 1) for t in learned.values()]))


def phrase_counts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases that each text needs in each language: one row per language."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[owner] + within * STRETCH
    lengths = np.minimum(offsets[owner + 1] - starts, STRETCH)
    order = np.argsort(-lengths, kind="stable")  # those still running are always the first ones
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(STRETCH), "left")
    codes = model.codes[data].astype(np.int32)
    width = len(model.tables[0]) and int(model.codes.max()) + 1
    states = np.zeros((len(model.tables), len(owner)), np.int32)
    found = np.zeros((len(model.tables), len(owner)), np.int32)
    for step in range(STRETCH):
        n = running[step]
        if n == 0:
            break
        code = codes[starts[:n] + step]
        for table, state, count in zip(model.tables, states, found):
            to = table[state[:n] * width + code]
            new = to >> 31  # -1 where a phrase starts
            count[:n] -= new
            state[:n] = to ^ new
    return np.stack([np.bincount(owner, f, len(sizes)) for f in found])


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                       keep: list[str] | None = None, max_rate: float = 0.75) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``phrase_rate`` and ``accepted`` to every document.

    The language whose automaton needs the fewest bits wins, ties going to the
    first name. ``score`` is its share of the likelihood, a phrase less being
    worth a factor of e. ``phrase_rate`` is phrases per byte. A text that is
    NULL or has no letter, or any text when no language was learned, is
    ``und`` with score 0. ``accepted`` is false for those and for texts of at
    least 40 bytes with more than ``max_rate`` phrases per byte, which are in
    no learned language. Input columns with these names are replaced.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def compute(data, offsets):
        sizes = np.diff(offsets)
        if not model.tables:
            none = np.zeros(len(sizes))
            return pa.array(np.full(len(sizes), UNDETERMINED, object), pa.string()), none, none, none > 0
        counts = phrase_counts(model, data, offsets)
        cost = counts * (model.phrase_bits / model.phrase_bits.mean())[:, None]
        best = cost.argmin(axis=0)
        score = 1 / np.exp(cost.min(axis=0) - cost).sum(axis=0)
        rate = counts[best, np.arange(len(sizes))] / np.maximum(sizes, 1)
        return (pa.array(names[best], pa.string()), score, rate, (rate <= max_rate) | (sizes < 40))

    out = add_text_columns(documents.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))),
                           text, compute, _OUTPUTS,
                           ["_letters", *(documents.columns if keep is None else keep)])
    known = F.col("_letters")
    return out.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(known & (F.col("lang_pred") != UNDETERMINED), F.col("score")).otherwise(0.0),
        "accepted": known & F.col("accepted") & (F.col("lang_pred") != UNDETERMINED),
    }).drop("_letters")
