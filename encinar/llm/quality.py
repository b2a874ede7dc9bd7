"""Quality rules: an isolation forest over rule statistics of each text.

Ordinary documents need many random splits to be told apart from the rest;
odd ones are isolated after a few. Every good labelled document counts for
where the paths end and for the cut-off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from encinar.llm.text_batches import SubstringHashes, add_text_columns, scramble, sums_per_text, word_spans
from encinar.session import written

REPEAT_WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MORE = ["n_lines", "n_distinct_words"]
_COUNT_TYPE = StructType([StructField(c, LongType()) for c in COUNTS + _MORE])
STATISTICS = ["word_length", "symbol_share", "repeated_lines", "repeated_words", "variety"]

# Good rows are split until a node holds fewer than two in this many.
RESOLUTION = 1024
# Scores are counted, and the threshold set, in steps of one part in this many.
SCORE_STEPS = 100_000


def rule_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` and ``_MORE`` for each text."""
    starts, ends, first = word_spans(data, offsets)
    hashes = SubstringHashes(data)
    texts = len(offsets) - 1
    salt = scramble(np.arange(1, texts + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner = np.repeat(np.arange(texts), np.diff(first))

    # Words inside any window of eight words that its text holds twice or more.
    words = hashes.of(starts, ends)
    n = max(len(words) - REPEAT_WINDOW + 1, 0)
    window = np.zeros(n, np.uint64)
    for i in range(REPEAT_WINDOW):
        window = window * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    inside = np.flatnonzero(owner[:n] == owner[REPEAT_WINDOW - 1:]) if n else np.zeros(0, np.int64)
    repeated = inside[_repeats(scramble(window[inside]) ^ salt[owner[inside]])]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + REPEAT_WINDOW, -1)
    in_repeat = np.cumsum(covered[:-1]) > 0

    # Lines that hold a word, and how many of them differ.
    breaks = np.flatnonzero(data == 10)
    heads = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    heads = heads[heads < len(data)]
    tails = np.append(heads[1:], len(data))
    tails = tails - ((tails > heads) & (data[tails - 1] == 10)) if len(heads) else tails
    filled = np.searchsorted(starts, tails) > np.searchsorted(starts, heads)
    heads, tails = heads[filled], tails[filled]
    line_owner = np.searchsorted(offsets, heads, "right") - 1
    lines = np.bincount(line_owner, minlength=texts)

    def per_byte(mask):
        return sums_per_text(mask, offsets)

    return [np.diff(first), per_byte(((data & 0xC0) != 0x80)) - _separators(data, offsets),
            per_byte(_SYMBOL[data]),
            lines - _distinct(hashes.of(heads, tails), line_owner, salt),
            sums_per_text(in_repeat, first), lines, _distinct(words, owner, salt)]


def _separators(data, offsets):
    return sums_per_text((data == 32) | (data >= 9) & (data <= 13), offsets)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Positions of keys that occur more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = np.zeros(len(keys), bool)
    twice[1:] |= same
    twice[:-1] |= same
    return order[twice]


def _distinct(hashes: np.ndarray, owner: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Number of different hashes of each owner."""
    order = np.argsort(hashes ^ salt[owner])
    keys = (hashes ^ salt[owner])[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return np.bincount(owner[order[fresh]], minlength=len(salt))


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """Rule statistics (columns) from the counts of each text (rows)."""
    words, chars, symbols, dup, repeat, lines, distinct = counts.T.astype(float)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.log2(chars / some + 1),                    # word length
        np.sqrt(symbols / np.maximum(chars, 1)),      # symbols among the characters
        dup / np.maximum(lines, 1),                   # lines seen before
        repeat / some,                                # words in repeated windows
        distinct / some ** 0.9])                      # variety of words, whatever the length


@dataclass
class IsolationForest:
    """Complete binary trees: node ``i`` splits into ``2i+1`` (below) and ``2i+2``."""

    features: np.ndarray
    cuts: np.ndarray
    depths: np.ndarray
    scale: float = 1.0
    threshold: float = 1.0

    def ends(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the node of the last level that each row comes to."""
        each = np.arange(len(rows))
        levels = int(np.log2(self.features.shape[1] + 1))
        for feature, cut in zip(self.features, self.cuts):
            node = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                node = 2 * node + 1 + (rows[each, feature[node]] >= cut[node])
            yield node

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row: near 1 for short paths, 0.5 and less for long ones."""
        total = np.zeros(len(rows))
        for node, depth in zip(self.ends(rows), self.depths):
            total += depth[node]
        return 2.0 ** (-total / len(self.features) / self.scale)


def _unsplit(n: np.ndarray) -> np.ndarray:
    """Average further path length among ``n`` rows left together."""
    many = np.maximum(n, 2)
    return np.where(n < 2, 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


def random_splits(low: np.ndarray, high: np.ndarray, trees: int = 100, levels: int = 11, seed: int = 5) -> IsolationForest:
    """Trees of random splits that fall anywhere between ``low`` and ``high``.

    That is the range of every statistic over good and bad rows. Values that
    good rows never have thus end in an empty node after a few splits.
    """
    rng = np.random.default_rng(seed)
    inner = 2 ** levels - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    spread = np.flatnonzero(high > low)
    lows, highs = (np.broadcast_to(edge, (trees, 1, len(edge))) for edge in (low, high))
    for level in range(levels if len(spread) else 0):
        nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        f = rng.choice(spread, (trees, 2 ** level))[..., None]
        lo, hi = np.take_along_axis(lows, f, 2), np.take_along_axis(highs, f, 2)
        cut = lo + rng.random(f.shape) * (hi - lo)
        features[:, nodes], cuts[:, nodes] = f[..., 0], cut[..., 0]
        below, above = highs.copy(), lows.copy()
        np.put_along_axis(below, f, cut, 2)
        np.put_along_axis(above, f, cut, 2)
        lows = np.stack([lows, above], 2).reshape(trees, -1, len(low))
        highs = np.stack([below, highs], 2).reshape(trees, -1, len(low))
    return IsolationForest(features, cuts, np.zeros((trees, 2 * inner + 1)))


def set_depths(forest: IsolationForest, held: np.ndarray, resolution: int = RESOLUTION) -> None:
    """Set the path lengths from the number of good rows that each last node of each tree holds.

    A path ends where a node holds fewer than two of every ``resolution`` good rows.
    """
    trees, inner = forest.features.shape
    counts = np.zeros((trees, 2 * inner + 1))
    counts[:, inner:] = held
    for node in range(inner - 1, -1, -1):
        counts[:, node] = counts[:, 2 * node + 1] + counts[:, 2 * node + 2]
    rows = counts[0, 0]
    size = min(resolution, rows)
    counts *= size / max(rows, 1)
    split = np.isfinite(forest.cuts) & (counts[:, :inner] >= 2)
    level = np.zeros(counts.shape)
    open_ = np.ones(counts.shape, bool)
    forest.depths = _unsplit(counts)
    for node in range(1, 2 * inner + 1):
        up = (node - 1) // 2
        open_[:, node] = open_[:, up] & split[:, up]
        level[:, node] = level[:, up] + 1
        forest.depths[:, node] = np.where(open_[:, node], level[:, node] + forest.depths[:, node], forest.depths[:, up])
    forest.scale = float(_unsplit(size)) or 1.0


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in STATISTICS])


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                quality: str = "quality", max_good_lost: float = 0.002) -> IsolationForest:
    """Fit the forest to all good labelled documents and calibrate its threshold on them.

    Texts that fail the base rule are left out. The threshold rejects at most
    the share ``max_good_lost`` of the good rows. Without good rows nothing is
    rejected. Only counts per node and per score come to the driver.
    """
    good = (labels.filter(F.col(quality).isNotNull() & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("_id")).agg((F.min(quality) > 0).alias("_good")))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).filter("_id IS NOT NULL")

    def measure(data, offsets):
        counts = rule_counts(data, offsets)
        return [*counts, *rule_statistics(np.column_stack(counts)).T]

    outputs = StructType(_COUNT_TYPE.fields + [StructField(c, DoubleType()) for c in STATISTICS])
    # Texts are measured before the join, so that it moves a few numbers of each instead of the text.
    measured = add_text_columns(texts, "_text", measure, outputs, ["_id"]).filter(~base_failed())
    rows = written(measured.select("_id", *STATISTICS).join(good, "_id").select("_good", *STATISTICS), "statistics")
    ranges = rows.agg(*[edge(c) for edge in (F.min, F.max) for c in STATISTICS]).first()
    low, high = np.array([x or 0.0 for x in ranges], float).reshape(2, -1)
    forest = random_splits(low, high)
    trees, inner = forest.features.shape
    good_rows = rows.filter("_good").select(*STATISTICS)

    def count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((trees, inner + 1), np.int64)
        for batch in batches:
            for tree, node in enumerate(forest.ends(_statistics(batch))):
                held[tree] += np.bincount(node - inner, minlength=inner + 1)
        place = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(held.ravel()[place])], ["place", "n"])

    counted = good_rows.mapInArrow(count_ends, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return forest
    held = np.zeros(trees * (inner + 1))
    held[counted["place"].to_numpy()] = counted["n"].to_numpy()
    set_depths(forest, held.reshape(trees, -1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.ceil(forest.scores(_statistics(batch)) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps)], ["step"])

    scored = good_rows.mapInArrow(score, "step long").groupBy("step").count().orderBy("step").toArrow()
    step, n = scored["step"].to_numpy(), scored["count"].to_numpy()
    # The lowest step with no more than the allowed share of good rows above it.
    above = n.sum() - np.cumsum(n)
    forest.threshold = float(step[np.argmax(above <= max_good_lost * n.sum())] / SCORE_STEPS)
    return forest


def base_failed():
    """Texts of under 20 words, or with over 30 % of their words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_quality(documents: DataFrame, forest: IsolationForest, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the rule counts, ``base_failed``, ``anomaly`` and ``kept`` to every document.

    ``kept`` is false for texts that fail the base rule and for those whose
    anomaly score is over the forest's threshold. A NULL text counts as empty.
    Input columns with these names are replaced.
    """
    outputs = StructType(_COUNT_TYPE.fields + [StructField("anomaly", DoubleType())])

    def compute(data, offsets):
        counts = rule_counts(data, offsets)
        return [*counts, forest.scores(rule_statistics(np.column_stack(counts)))]

    judged = add_text_columns(documents, text, compute, outputs, keep)
    return (judged.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= forest.threshold)))
