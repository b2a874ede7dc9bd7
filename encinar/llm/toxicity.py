"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a short vector; the dot product of two terms'
vectors is the weight of their meeting in one text. The machine thus learns
that an insult together with a group's name counts for more than either
(Rendle, "Factorization machines", ICDM 2010). Terms are whole words and word
beginnings, so inflected forms of a learned word count too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, LongType, StructField, StructType
import pyarrow as pa

from encinar.llm.text_batches import SubstringHashes, add_text_columns, sums_per_text, word_spans

# Bytes of word beginnings that are terms, besides the whole word.
BEGINNINGS = (4, 6)
# Labelled texts that must hold a term before it can have weights.
LEAST_TEXTS = 5


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all term occurrences (a row per kind of term) and each text's first word."""
    starts, ends, first = word_spans(data, offsets)
    hashes = SubstringHashes(data, fold=True)
    kinds = [hashes.of(starts, ends)]
    for k, size in enumerate(BEGINNINGS, 1):
        kinds.append(hashes.of(starts, np.minimum(starts + size, ends)) ^ np.uint64(k))
    return np.stack(kinds), first


@dataclass
class FactorizationMachine:
    """Weights of the learned terms; ``slots`` finds a term's row by the low bits of its hash."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray  # first column: linear weight; the others: the term's vector
    slots: np.ndarray

    @classmethod
    def of(cls, bias: float, terms: np.ndarray, weights: np.ndarray, slot_bits: int = 20):
        """Keep the strongest of terms that fall into one slot."""
        order = np.argsort(np.abs(weights).sum(axis=1), kind="stable")
        slots = np.full(1 << slot_bits, -1, np.int32)
        slots[(terms[order] & np.uint64(len(slots) - 1)).astype(np.int64)] = order
        return cls(bias, terms, weights, slots)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic. Every term occurrence counts."""
        hashes, first = term_hashes(data, offsets)
        size = text_scale(np.diff(first))
        sums = np.zeros((len(offsets) - 1, self.weights.shape[1]))
        squares = np.zeros(len(offsets) - 1)
        for kind in hashes:
            rows = self.slots[(kind & np.uint64(len(self.slots) - 1)).astype(np.int64)]
            at = np.flatnonzero(rows >= 0)
            at = at[self.terms[rows[at]] == kind[at]]
            found = self.weights[rows[at]]
            bounds = np.searchsorted(at, first)
            for f in range(found.shape[1]):
                sums[:, f] += sums_per_text(found[:, f], bounds)
            squares += sums_per_text((found[:, 1:] ** 2).sum(axis=1), bounds)
        pairs = 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares) * size ** 2
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] * size + pairs, -40, 40)))


def text_scale(words: np.ndarray) -> np.ndarray:
    """Value of one term occurrence: chance hits of harmless terms weigh alike in texts of any length."""
    return 4 / np.sqrt(np.maximum(words, 1))


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], toxic: np.ndarray, vector: int = 4,
          rounds: int = 60, rate: float = 0.2, seed: int = 3) -> FactorizationMachine:
    """Fit the machine by full-batch Adam on (terms, counts, words) of each labelled text.

    A term gets weights if at least ``LEAST_TEXTS`` texts hold it and toxic
    ones do so somewhat more often than by chance (two standard deviations).
    That leaves in terms that are harmless alone and toxic together, since
    their meetings lift both; regularisation keeps chance finds small.
    """
    sizes = np.array([len(t) for t, _, _ in documents], np.int64)
    terms = np.concatenate([t for t, _, _ in documents]) if len(documents) else np.zeros(0, np.uint64)
    known, column, texts_with = np.unique(terms, return_inverse=True, return_counts=True)
    if len(known) == 0 or toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return FactorizationMachine.of(float(np.log(share / (1 - share))), np.zeros(0, np.uint64),
                                       np.zeros((0, vector + 1)))
    share = toxic.mean()
    with_toxic = np.bincount(column, np.repeat(toxic, sizes), len(known))
    common = with_toxic - share * texts_with > 2 * np.sqrt(share * (1 - share) * texts_with)
    common &= texts_with >= LEAST_TEXTS
    renumbered = np.cumsum(common) - 1
    used = common[column]
    row = np.repeat(np.arange(len(documents)), sizes)[used]
    column = renumbered[column][used]
    scale = text_scale(np.array([w for _, _, w in documents]))
    count = np.concatenate([c for _, c, _ in documents])[used]
    value = count * scale[row]
    square = count * scale[row] ** 2
    known, n = known[common], len(documents)

    rng = np.random.default_rng(seed)
    weights = np.column_stack([np.zeros(len(known)), rng.normal(0, 0.01, (len(known), vector))])
    bias = float(np.log(share / (1 - share)))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        taken = weights[column]
        sums = np.column_stack([np.bincount(row, taken[:, f] * value, n) for f in range(vector + 1)])
        own = np.bincount(row, (taken[:, 1:] ** 2).sum(axis=1) * square, n)
        logit = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - own)
        error = 1 / (1 + np.exp(-np.clip(logit, -40, 40))) - toxic
        slope = error[row]
        gradient = 0.0005 * weights + np.column_stack(
            [np.bincount(column, slope * value, len(known))]
            + [np.bincount(column, slope * (value * sums[row, f] - square * taken[:, f]), len(known))
               for f in range(1, vector + 1)]) / n
        bias -= rate * error.mean()
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-4)
        weights = weights - move
    return FactorizationMachine.of(bias, known, weights)


_TERMS = StructType([StructField("_terms", ArrayType(LongType())), StructField("_counts", ArrayType(FloatType())),
                     StructField("_words", LongType())])


def _counted_terms(data, offsets):
    """Distinct terms of each text with their counts, and its number of words."""
    hashes, first = term_hashes(data, offsets)
    terms, counts = [], []
    for a, b in zip(first, first[1:]):
        t, c = np.unique(hashes[:, a:b], return_counts=True)
        terms.append(t.view(np.int64))
        counts.append(c.astype(np.float32))
    return (pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.float32())), np.diff(first))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", max_rows: int = 6_000) -> FactorizationMachine:
    """Learn from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    A document with several labels is toxic if one of them says so.
    """
    chosen = (labels.filter(F.col(toxic).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(toxic).alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    rows = add_text_columns(texts.join(F.broadcast(chosen), "_id"), "_text", _counted_terms, _TERMS,
                            ["_id", "_toxic"]).toArrow().sort_by("_id")
    documents = [(np.asarray(t.values).view(np.uint64), np.asarray(c.values), w.as_py())
                 for t, c, w in zip(rows["_terms"], rows["_counts"], rows["_words"])]
    return train(documents, rows["_toxic"].to_numpy().astype(float))


def score_toxicity(documents: DataFrame, machine: FactorizationMachine, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add the toxicity ``score`` (0 to 1) of every whole text.

    A NULL or empty text gets the score of a text without terms. An input
    column named ``score`` is replaced.
    """
    return add_text_columns(documents, text, lambda data, offsets: [machine.scores(data, offsets)],
                            StructType([StructField("score", DoubleType())]), keep)
