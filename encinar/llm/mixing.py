"""Mix sources to target weights by iterative proportional fitting.

Documents are counted in cells, one per combination of source, language and
topic. The cells' token weights are raked: scaled to the target shares of one
dimension after the other until all of them hold at once (Deming and Stephan,
1940). Each document is then drawn with its cell's probability.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from encinar.llm.text_batches import SubstringHashes, add_text_columns, text_bytes, whole_text_blocks, word_spans
from encinar.session import written

_BUCKETS = 256


def word_profiles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector of hashed word counts for each text, and its number of words."""
    starts, ends, first = word_spans(data, offsets)
    texts, words = len(offsets) - 1, np.diff(first)
    buckets = (SubstringHashes(data, fold=True).of(starts, ends) % np.uint64(_BUCKETS)).astype(np.int64)
    owner = np.repeat(np.arange(texts), words)
    counts = np.bincount(owner * _BUCKETS + buckets, minlength=texts * _BUCKETS).reshape(texts, _BUCKETS)
    profile = np.log1p(counts)
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9), words


@dataclass
class TopicModel:
    """Two levels of centres: ``coarse`` ones, mostly languages, and ``topics`` in what is left."""

    coarse: np.ndarray
    topics: np.ndarray

    def remainders(self, profiles: np.ndarray) -> np.ndarray:
        return profiles - self.coarse[(profiles @ self.coarse.T).argmax(axis=1)]

    def assign(self, profiles: np.ndarray) -> np.ndarray:
        return (self.remainders(profiles) @ self.topics.T).argmax(axis=1).astype(np.int32)


def _centres(profiles: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means."""
    centres = profiles[np.random.default_rng(1).choice(len(profiles), min(count, len(profiles)), replace=False)]
    for _ in range(rounds):
        nearest = (profiles @ centres.T).argmax(axis=1)
        sums = np.stack([profiles[nearest == k].sum(axis=0) for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_topics(documents: DataFrame, text: str = "text", topics: int = 8, coarse: int = 8,
               max_rows: int = 2_000) -> TopicModel:
    """Cluster the word profiles of all texts.

    Topics are clusters of what the coarse centres leave unexplained, so every
    language can have every topic. The centres start from a clustering of at
    most ``max_rows`` texts, chosen by a hash of the text.
    """
    rows = documents.filter(F.length(text) > 0).select(F.col(text).alias("_text"), F.xxhash64(text).alias("_order"))
    # Only hashes are sorted; texts are read once it is known which are needed.
    last = rows.select("_order").distinct().orderBy("_order").limit(max_rows).agg(F.max("_order")).first()[0]
    rows = rows.filter(F.col("_order") <= F.lit(last)).dropDuplicates(["_order"])
    outputs = StructType([StructField("_profile", ArrayType(DoubleType()))])
    found = add_text_columns(rows, "_text", lambda data, offsets: [
        pa.array(list(word_profiles(data, offsets)[0]), pa.list_(pa.float64()))], outputs, ["_order"])
    profiles = np.array([r["_profile"] for r in found.orderBy("_order").collect()]).reshape(-1, _BUCKETS)
    if not len(profiles):
        return TopicModel(np.zeros((1, _BUCKETS)), np.zeros((1, _BUCKETS)))
    model = TopicModel(_centres(profiles, coarse), np.zeros((1, _BUCKETS)))
    model.topics = _centres(model.remainders(profiles), topics)
    return refine_topics(documents, model, text)


def refine_topics(documents: DataFrame, model: TopicModel, text: str = "text", rounds: int = 2) -> TopicModel:
    """Move the centres to the middle of all documents that are nearest to them.

    Every round is a pass over all texts, which are added up in their tasks.
    """
    for _ in range(rounds):
        def run(batches, model=model):
            sums = np.zeros((len(model.coarse) + len(model.topics), _BUCKETS))
            for batch in batches:
                for block in whole_text_blocks(batch, text):
                    profiles, words = word_profiles(*text_bytes(block.column(text)))
                    profiles = profiles[words > 0]
                    np.add.at(sums, (profiles @ model.coarse.T).argmax(axis=1), profiles)
                    np.add.at(sums, len(model.coarse) + model.assign(profiles), model.remainders(profiles))
            yield pa.RecordBatch.from_pydict({"entry": np.arange(sums.size, dtype=np.int32), "value": sums.ravel()})

        total = np.zeros((len(model.coarse) + len(model.topics)) * _BUCKETS)
        found = documents.select(text).mapInArrow(run, "entry int, value double").groupBy("entry").agg(F.sum("value"))
        for entry, value in found.collect():
            total[entry] = value
        total = total.reshape(-1, _BUCKETS)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        # A centre without documents stays where it is.
        centres = np.where(size > 1e-9, total / np.maximum(size, 1e-9), np.concatenate([model.coarse, model.topics]))
        model = TopicModel(centres[:len(model.coarse)], centres[len(model.coarse):])
    return model


def add_topics(documents: DataFrame, model: TopicModel, text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """Add the nearest topic's number as ``topic`` and the number of words as ``n_tokens``."""
    def compute(data, offsets):
        profiles, words = word_profiles(data, offsets)
        return [model.assign(profiles), words]

    return add_text_columns(documents, text, compute,
                            StructType([StructField("topic", IntegerType()), StructField("n_tokens", LongType())]), keep)


def _off_target(weights: np.ndarray, codes: list[np.ndarray], goals: list[np.ndarray]) -> list[np.ndarray]:
    """How far each value's weight is from its goal, as a share of the goal."""
    return [np.where(g > 0, np.bincount(c, weights, len(g)) / np.where(g > 0, g, 1) - 1, 0) for c, g in zip(codes, goals)]


def rake(tokens: np.ndarray, codes: list[np.ndarray], goals: list[np.ndarray], most: float = np.inf,
         tolerance: float = 0.005) -> tuple[np.ndarray, bool]:
    """Scale the tokens of cells, each at ``most`` so many times, until every dimension has its goals.

    ``codes`` has each cell's value in every dimension, ``goals`` the weight
    of each value. Returns the weights and whether they meet the goals. It ends when no value is further than ``tolerance`` from
    its goal, or when 100 more rounds bring the worst hardly closer, as
    happens with goals that contradict each other.
    """
    weights, factors, errors = tokens, np.ones(len(tokens)), []
    while len(weights):
        for code, goal in zip(codes, goals):
            sums = np.bincount(code, weights, len(goal))
            factors = factors * (goal / np.where(sums > 0, sums, 1))[code]
            weights = tokens * np.minimum(factors, most)
        errors.append(max(np.abs(e).max() for e in _off_target(weights, codes, goals)))
        if errors[-1] < tolerance or len(errors) > 100 and errors[-1] > 0.99 * errors[-101]:
            return weights, errors[-1] < tolerance
    return weights, True


def reachable_goals(goals: np.ndarray, sizes: np.ndarray, share: float) -> np.ndarray:
    """Lower goals that ask for more than a value has, and share out the rest among the others.

    ``share`` times a goal is what is drawn of the ``sizes``.
    """
    most, full, out = sizes / share, np.zeros(len(goals), bool), goals
    while ((out > most) & ~full).any():
        full |= out > most
        rest = np.where(full, 0, goals)
        out = np.where(full, most, rest * ((goals.sum() - most[full].sum()) / (rest.sum() or 1.0)))
    return out


def mix_documents(documents: DataFrame, id_col: str = "doc_id",
                  dimensions: tuple[str, ...] = ("source", "lang", "topic"), tokens: str = "n_tokens",
                  exponent: float = 0.85, share: float = 0.6,
                  targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add the sampling ``probability`` and the decision ``sampled`` to every document.

    Without ``targets``, each dimension's present token shares are tempered by
    ``exponent``, which lifts small sources. A value too rare for its tempered
    share is kept whole and the others share the rest, so the draw keeps the
    ``share`` of all tokens. With ``targets`` it keeps less if they want more
    of something rare than there is. A cell that is kept whole leaves the rest
    to others. A document's
    draw depends on its id alone: copies of an id share their fate, and a
    larger share keeps all that a smaller one kept. NULL in a dimension is a
    value of its own. Cells without a token keep all their documents. A warning
    names targets that cannot be met. The cells, not the documents, have to fit
    in the driver's memory. Input columns with these names are replaced.
    """
    def value(dimension):
        return F.coalesce(F.concat(F.lit("="), F.col(dimension).cast("string")), F.lit(""))

    keys = [f"_{d}" for d in dimensions]
    keyed = documents.drop("probability", "sampled").withColumns({k: value(d) for k, d in zip(keys, dimensions)})
    cells = keyed.groupBy(*keys).agg(F.sum(tokens).alias("_tokens")).filter("_tokens > 0").toArrow()
    sizes = cells["_tokens"].to_numpy().astype(float)
    names, codes, goals, missing = [], [], [], []
    for key, dimension in zip(keys, dimensions):
        found, code = np.unique(np.array(cells[key].to_pylist(), object), return_inverse=True)
        if targets and dimension in targets:
            given = dict(targets[dimension].select(value(dimension), F.col("share").cast("double")).collect())
            goal = np.array([given.get(v) or 0.0 for v in found])
            missing += [f"{dimension}{v}" for v in given.keys() - set(found) if given[v]]
        else:
            goal = np.bincount(code, sizes, len(found)) ** exponent
        goal = goal / (goal.sum() or 1.0) * sizes.sum()
        if not (targets and dimension in targets):
            goal = reachable_goals(goal, np.bincount(code, sizes, len(found)), share)
        names.append([f"{dimension}{v}" for v in found])
        codes.append(code)
        goals.append(goal)
    weights, met = rake(sizes, codes, goals)
    unmet = [f"{n} ({e:+.1%})" for name, off in zip(names, _off_target(weights, codes, goals))
             for n, e in zip(name, off) if abs(e) >= 0.005] + [f"{n} (no tokens)" for n in sorted(missing)]
    if unmet:
        warnings.warn(f"{len(unmet)} target weights cannot be met: {', '.join(unmet[:20])}", stacklevel=2)
    if not met:
        goals = [np.bincount(c, weights, len(g)) for c, g in zip(codes, goals)]
    # No value can give more tokens than it has.
    share = min([share, *(np.min(np.bincount(c, sizes, len(g))[g > 0] / g[g > 0], initial=share)
                          for c, g in zip(codes, goals))])
    while share * np.max(weights / sizes, initial=0.0) > 1:
        bounded, met = rake(sizes, codes, goals, 1 / share)
        # Tempered shares are no promise: what comes nearest to them will do.
        if met or not targets:
            weights = bounded
            break
        share *= 0.95
    chance = np.minimum(share * weights / sizes, 1.0)
    chances = documents.sparkSession.createDataFrame(pa.table({**{k: cells[k] for k in keys}, "probability": chance}))
    # Its size is known, so Spark sends it to the documents while it is small.
    drawn = keyed.join(written(chances, "chances"), keys, "left").drop(*keys).fillna(1.0, "probability")
    uniform = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mixing")), 11) / F.lit(float(1 << 53))
    return drawn.withColumn("sampled", uniform < F.col("probability"))
