"""Approximate nearest neighbours in learned partitions.

A graph of the nearest neighbours in a sample is cut into partitions of equal
size with few edges between them. A small classifier learns which partitions
hold a vector's neighbours; it places every row in the index and sends each
query to its most probable partitions, where exact products rank the rows
(Dong et al., "Learning space partitions for nearest neighbor search", ICLR
2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encinar.session import checkpoint_root

# Rows and queries of a partition that are compared in one task.
ROWS_PER_TASK = 20_000
QUERIES_PER_TASK = 4_000
_QUERY_BLOCK = 256


@dataclass
class PartitionRouter:
    """Softmax classifier over partitions, and how many of them a query needs."""

    weights: np.ndarray
    probes: int

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights[:-1] + self.weights[-1]


def usable_vectors(table: DataFrame, id_col: str, vector: str) -> DataFrame:
    """``_id, _vector`` of the rows whose vector is whole, finite and not zero."""
    v = F.col("_vector")
    sound = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(v, lambda x: x != 0))
    return table.select(F.col(id_col).alias("_id"), F.col(vector).cast("array<double>").alias("_vector")).filter(sound)


def cut_graph(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 20, slack: float = 1.05,
              seed: int = 2) -> np.ndarray:
    """Divide the nodes into parts of about equal size with few edges between parts.

    ``neighbours`` lists each node's neighbours. It starts from halves split
    at medians and moves nodes to where most of their neighbours are, as long
    as there is room.
    """
    rng, nodes = np.random.default_rng(seed), len(neighbours)
    part = np.zeros(nodes, np.int64)
    for _ in range(int(np.ceil(np.log2(parts)))):
        side = vectors @ rng.normal(size=vectors.shape[1])
        for p in np.unique(part):
            inside = np.flatnonzero(part == p)
            upper = inside[np.argsort(side[inside], kind="stable")[len(inside) // 2:]]
            part[upper] += 1 << 20
        part = np.unique(part, return_inverse=True)[1]
    part %= parts
    room = int(np.ceil(nodes / parts * slack))
    size = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        ties = neighbour_shares(neighbours, part, parts)
        gain = ties.max(axis=1) - ties[np.arange(nodes), part]
        moved = 0
        for node in np.argsort(-gain, kind="stable"):
            if gain[node] <= 0:
                break
            to = ties[node].argmax()
            if to != part[node] and size[to] < room:
                size[part[node]] -= 1
                size[to] += 1
                part[node] = to
                moved += 1
        if not moved:
            break
    return part


def neighbour_shares(neighbours: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Share of each node's neighbours in each part."""
    shares = np.zeros((len(neighbours), parts))
    np.add.at(shares, (np.arange(len(neighbours))[:, None], part[neighbours]), 1 / neighbours.shape[1])
    return shares


def fit_router(vectors: DataFrame, partitions: int = 32, max_rows: int = 4_096, wanted: int = 20,
               recall: float = 0.97) -> PartitionRouter:
    """Learn partitions from at most ``max_rows`` vectors, chosen by a hash of their id.

    ``vectors`` is as ``usable_vectors`` gives it. The number of partitions to
    probe is the smallest that finds the share ``recall`` of the ``wanted``
    nearest rows in the sample.
    """
    rows = vectors.orderBy(F.xxhash64("_id"), "_id").limit(max_rows).toArrow()
    sizes = rows["_vector"].combine_chunks().value_lengths().to_numpy()
    if len(sizes) == 0:
        return PartitionRouter(np.zeros((1, 1)), 1)
    width = np.bincount(sizes).argmax()
    sample = np.array([v for v in rows["_vector"].to_pylist() if len(v) == width])
    sample = np.unique(sample, axis=0)  # copies would be each other's only neighbours
    wanted = min(wanted, len(sample) - 1)
    if len(sample) < 4 * partitions or wanted < 1:
        return PartitionRouter(np.zeros((width + 1, 1)), 1)
    nearness = sample @ sample.T
    np.fill_diagonal(nearness, -np.inf)
    neighbours = np.argpartition(-nearness, wanted, axis=1)[:, :wanted]
    part = cut_graph(neighbours, sample, partitions)
    goal = 0.5 * neighbour_shares(neighbours, part, partitions) + 0.5 * np.eye(partitions)[part]

    inputs = np.column_stack([sample, np.ones(len(sample))])
    weights = np.zeros((width + 1, partitions))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):
        logits = inputs @ weights
        guess = np.exp(logits - logits.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (guess - goal) / len(inputs) + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)

    logits = inputs @ weights
    placed = logits.argmax(axis=1)
    rank = (-logits).argsort(axis=1).argsort(axis=1)
    needed = np.sort(rank[np.arange(len(sample))[:, None], placed[neighbours]].ravel())
    return PartitionRouter(weights, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def _matrix(column, width: int | None = None) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if width is None else width)


def _route(vectors: DataFrame, router: PartitionRouter, probes: int) -> DataFrame:
    """Add ``_parts``: the ``probes`` most probable partitions of each vector."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-router.logits(_matrix(batch.column("_vector"))), axis=1, kind="stable")[:, :probes]
                parts = pa.ListArray.from_arrays(pa.array(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]),
                                                 pa.array(order.astype(np.int32).ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, parts], ["_id", "_vector", "_parts"])

    return vectors.mapInArrow(run, "_id long, _vector array<double>, _parts array<int>")


def rank_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
              wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` rows with the largest inner product for each query, its own row left out."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    # Of equal vectors, only the smallest ids can be among the nearest.
    _, same = np.unique(rows, axis=0, return_inverse=True)
    same = same.ravel()
    grouped = np.argsort(same, kind="stable")
    place = np.arange(len(rows)) - np.searchsorted(same[grouped], same[grouped])
    kept = np.sort(grouped[place <= wanted])
    rows, row_ids = rows[kept], row_ids[kept]

    found = []
    for i in range(0, len(queries), _QUERY_BLOCK):
        block, own = queries[i:i + _QUERY_BLOCK], query_ids[i:i + _QUERY_BLOCK, None]
        rough = block @ rows.T
        rough[own == row_ids] = -np.inf
        if len(rows) > wanted:
            least = -np.partition(-rough, wanted - 1, axis=1)[:, wanted - 1:wanted]
        else:
            least = np.full((len(block), 1), -np.finfo(float).max)
        # Matrix products round differently from place to place; near ties are computed again one by one.
        least = np.maximum(least - 1e-9 * np.abs(least), -np.finfo(float).max)
        q, r = np.nonzero(rough >= least)
        score = (block[q] * rows[r]).sum(axis=1)
        best = np.lexsort((row_ids[r], -score, q))
        q, r, score = q[best], r[best], score[best]
        top = np.arange(len(q)) - np.searchsorted(q, q) < wanted
        found.append((own[q[top], 0], row_ids[r[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_vectors(rows: DataFrame, queries: DataFrame, router: PartitionRouter, wanted: int = 20) -> DataFrame:
    """The ``wanted`` nearest rows of each query, by inner product: ``query_id, rank, vec_id, score``.

    Both inputs are as ``usable_vectors`` gives them, with distinct integer
    ids; a query is not its own neighbour. Vectors whose length is not that of
    most others take no part. Ties go to the smaller id. A full partition is
    dealt out over several tasks on both sides.
    """
    checkpoint_root(rows.sparkSession)
    width = len(router.weights) - 1
    fits = F.size("_vector") == width
    index = _route(rows.filter(fits), router, 1).select("_id", "_vector", F.col("_parts")[0].alias("part")).checkpoint()
    asked = (_route(queries.filter(fits), router, router.probes)
             .select("_id", "_vector", F.explode("_parts").alias("part")).checkpoint())

    def shares(table, most):
        counted = table.groupBy("part").count()
        return counted.select("part", F.ceil(F.col("count") / most).cast("int").alias("n"))

    # One row per partition: how many ways its rows and its queries are dealt.
    deal = (shares(index, ROWS_PER_TASK).withColumnRenamed("n", "row_ways")
            .join(shares(asked, QUERIES_PER_TASK).withColumnRenamed("n", "query_ways"), "part"))
    ways = F.broadcast(deal)

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def own(n):
        return F.pmod(F.xxhash64("_id"), F.col(n)).cast("int")

    left = asked.join(ways, "part").select("part", own("query_ways").alias("q"), every("row_ways").alias("r"), "_id", "_vector")
    right = index.join(ways, "part").select("part", every("query_ways").alias("q"), own("row_ways").alias("r"), "_id", "_vector")

    def compare(some_queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(some_queries) or not len(some_rows):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        found = rank_rows(_matrix(some_queries["_vector"]), some_queries["_id"].to_numpy(),
                          _matrix(some_rows["_vector"]), some_rows["_id"].to_numpy(), wanted)
        return pa.table([pa.array(x) for x in found], names)

    near = (left.groupBy("part", "q", "r").cogroup(right.groupBy("part", "q", "r"))
            .applyInArrow(compare, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= wanted)
            .select("query_id", "rank", "vec_id", "score"))
