"""Whiten vectors with the leading components of their covariance.

The components come from subspace iteration with a Chebyshev filter (Zhou et
al., "Self-consistent-field calculations using Chebyshev-filtered subspace
iteration", J. Comput. Phys. 2006). Each step multiplies a few vectors by the
covariance in one pass over the rows, X'(XQ)/n, so the covariance itself is
never built; Spark's driver holds matrices of dimensions x components only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from encinar.session import written

# Steps and offset that turn entries into whole numbers: equal vectors are then equal exactly.
STEPS, OFFSET = 64, 1_000_000
# Rows that are multiplied at once.
_BLOCK = 8_192


def whole_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Add ``_x``: floor(64 c) + 1,000,000 of every entry c, as longs.

    Rows whose vector is NULL, empty, or holds a NULL, a non-finite entry or
    one of 2**40 or more are left out. Of vectors of several lengths, the most frequent
    length counts (the greater on ties), and the others are left out.
    """
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda c: F.coalesce(F.abs(c) < float(1 << 40), F.lit(False)) & ~F.isnan(c)) & (F.size(v) > 0)
    x = F.transform(v, lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    rows = table.filter(sound).withColumn("_x", x)
    common = rows.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("_x") == (common["size"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of an Arrow column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(rows: DataFrame) -> DataFrame:
    """The ``_x`` of many rows as one binary value, and their number: passes then hardly unpack anything."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                x = _matrix(batch.column("_x").slice(at, _BLOCK))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([len(x)])], ["_xs", "_rows"])

    return rows.select("_x").mapInArrow(run, "_xs binary, _rows long")


def _summed(blocks: DataFrame, compute, shape: tuple[int, ...], kind=np.float64) -> np.ndarray:
    """Sum of ``compute(x)`` over all packed rows x, added up by Spark entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for xs, rows in zip(batch.column("_xs"), batch.column("_rows").to_pylist()):
                total += compute(np.frombuffer(xs.as_buffer(), np.int64).reshape(rows, -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                         ["entry", "value"])

    out = np.zeros(int(np.prod(shape)), kind)
    sums = blocks.mapInArrow(run, f"entry int, value {'double' if kind is np.float64 else 'long'}")
    for entry, value in sums.groupBy("entry").agg(F.sum("value")).collect():
        out[entry] = value
    return out.reshape(shape)


@dataclass
class Whitening:
    """Leading components of a covariance: unit vectors as columns, by falling eigenvalue."""

    n: int
    sums: np.ndarray         # exact sum of each dimension
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    residual: float          # largest |V q - e q| of a component, as a share of the largest eigenvalue
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - S/n; whole numbers are subtracted before anything is rounded."""
        base = self.sums // self.n
        return (x - base) - (self.sums - base * self.n) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)


def leading_components(multiply, size: int, wanted: int, tolerance: float = 2e-14, seed: int = 5,
                       max_rounds: int = 60) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``wanted`` largest eigenvalues, their vectors and the largest relative residual.

    ``multiply(Q)`` gives V Q for a positive semidefinite V. A polynomial
    that stays small on the unwanted part of the spectrum is applied by its
    recurrence, then QR and Rayleigh-Ritz turn the block into approximate
    eigenvectors. Those whose residual |V q - e q| is as small as rounding
    allows are certified and locked, from the largest on; the others are
    filtered on. The block holds random spare vectors beyond the wanted ones.
    """
    rng, block = np.random.default_rng(seed), min(size, 3 * wanted)
    q = np.linalg.qr(rng.normal(size=(size, block)))[0]
    locked, best, stalled = 0, np.inf, 0
    for _ in range(max_rounds):
        vq = multiply(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = max(values[0], np.finfo(float).tiny)
        residuals = np.linalg.norm(vq - q * values, axis=0)[:wanted] / top
        worst = float(residuals.max())
        stalled = 0 if worst < 0.5 * best else stalled + 1
        best = min(best, worst)
        # Rounding leaves a residual that no further round lowers.
        if worst < tolerance or block == size or (stalled >= 2 and worst < 1e-12):
            return np.maximum(values[:wanted], 0), q[:, :wanted], worst
        while locked < wanted - 1 and residuals[locked] < tolerance:
            locked += 1
        cut = max(values[-1], 1e-14 * top)

        def growth(value):
            return np.arccosh(max(2 * value / cut - 1, 1 + 1e-9))

        # A high degree would drown the last wanted vector in the first unlocked one.
        spread = growth(values[locked]) - growth(values[wanted - 1])
        degree = int(np.clip(min(18 / max(spread, 1e-9), 36 / growth(values[wanted - 1])), 2, 40))
        fixed, active = q[:, :locked], q[:, locked:]

        def outside(y):
            return y - fixed @ (fixed.T @ y)

        # Chebyshev polynomials of V mapped so that 0..cut becomes -1..1, scaled by their value at the top.
        half, first = cut / 2, values[locked]
        scale = half / (first - half)
        before, now, factor = active, outside(multiply(active) - half * active) * (scale / half), scale
        for _ in range(degree - 1):
            following = 1 / (2 / scale - factor)
            before, now = now, outside(2 * following / half * (multiply(now) - half * now) - factor * following * before)
            factor = following
        q = np.linalg.qr(np.column_stack([fixed, now]))[0]
    raise ArithmeticError(f"components not found: residual {worst:.1e} after {max_rounds} rounds")


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the distinct ``_x`` of ``whole_vectors``; None without any.

    Components without variance are left out, so there can be fewer than asked for.
    """
    rows = written(_packed(vectors.select("_x").distinct()), "vectors")
    head = rows.select("_rows", (F.octet_length("_xs") / 8 / F.col("_rows")).cast("int").alias("size")).agg(
        F.sum("_rows").alias("n"), F.max("size").alias("size")).first()
    if not head["n"]:
        return None
    size = head["size"]
    sums = _summed(rows, lambda x: x.sum(axis=0), (size,), np.int64)
    model = Whitening(head["n"], sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    model.trace = float(_summed(rows, lambda x: (model.centred(x) ** 2).sum(axis=0), (size,)).sum()) / model.n
    if model.trace == 0:
        return model

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(x):
            x = model.centred(x)
            return x.T @ (x @ q)
        return _summed(rows, product, q.shape) / model.n

    values, found, model.residual = leading_components(multiply, size, min(components, size))
    real = values > 1e-12 * values[0]
    # The largest entry of a component is positive, which fixes its sign.
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    model.components, model.eigenvalues = (found * signs)[:, real], values[real]

    def squares(x):
        w = model.whiten(x)
        return w.T @ w

    k = len(model.eigenvalues)
    model.identity_error = float(np.abs(_summed(rows, squares, (k, k)) / model.n - np.eye(k)).max())
    return model


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sum of (n x - S)**2 of each row, NULL where it does not fit a long."""
    off = x * model.n - model.sums
    if len(off) and float(np.abs(off).max()) ** 2 * off.shape[1] < 2 ** 63:
        return pa.array((off ** 2).sum(axis=1))
    exact = (off.astype(object) ** 2).sum(axis=1)
    return pa.array([int(d) if d < 2 ** 63 else None for d in exact], pa.int64())


def whiten_vectors(vectors: DataFrame, model: Whitening | None, id_col: str) -> DataFrame:
    """One row per vector and component: the whitened coordinate and what the component explains.

    ``vectors`` come from ``whole_vectors``. ``deviation`` is the exact sum of
    (n x - S)**2 over the dimensions. Without a model there are no rows.
    """
    schema = StructType([vectors.schema[id_col]] + [StructField(n, t) for n, t in (
        ("component", IntegerType()), ("n", LongType()), ("deviation", LongType()), ("whitened", DoubleType()),
        ("explained", DoubleType()), ("identity_error", DoubleType()))])
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    k, explained = len(model.eigenvalues), model.eigenvalues / model.trace

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                x, rows = _matrix(batch.column("_x")), np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows), model.n)), _deviations(x, model).take(pa.array(rows)),
                     pa.array(model.whiten(x).ravel()), pa.array(np.tile(explained, len(x))),
                     pa.array(np.full(len(rows), model.identity_error))], schema.names)

    return vectors.select(id_col, "_x").mapInArrow(run, schema)
