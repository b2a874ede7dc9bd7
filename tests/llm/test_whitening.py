"""Whitening against numpy's eigenvectors, on made-up vectors."""

import numpy as np

from encinar.llm.whitening import fit_whitening, leading_components, whiten_vectors, whole_vectors


def whitened(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    vectors = whole_vectors(table, "embedding")
    return whiten_vectors(vectors, fit_whitening(vectors, 4), "vec_id").toPandas()


def test_components_of_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 10)) * np.linspace(1, 3, 10) + 5
    odd = [None, [], [1.0], [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [1e300] * 10]
    rows = [(i, p.tolist(), "clash") for i, p in enumerate([*points, *[points[0]] * 200])]
    found = whitened(spark, rows + [(1_000 + i, v, None) for i, v in enumerate(odd)])
    x = np.unique(np.floor(points * 64).astype(int) + 1_000_000, axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 600 * 4 and set(found.n) == {400} and found.identity_error.max() < 1e-10
    for k in range(1, 5):
        part = found[found.component == k].sort_values("vec_id")
        want = (np.floor(points * 64) + 1_000_000 - x.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        got = part.whitened.to_numpy()[:400]
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-8
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-10)
    exact = ((np.floor(points * 64).astype(int) + 1_000_000) * 400 - x.sum(axis=0)) ** 2
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist()[:400] == exact.sum(axis=1).tolist()


def test_few_or_equal_vectors(spark):
    assert len(whitened(spark, [])) == 0
    assert len(whitened(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")])) == 0  # no variance, no component
    assert set(whitened(spark, [(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")]).component) == {1}


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    spectrum = np.concatenate([[500.0], np.linspace(10, 9, 199)])
    values, vectors, residual = leading_components(lambda q: basis @ (spectrum[:, None] * (basis.T @ q)), 200, 8)
    assert np.allclose(values, spectrum[:8], rtol=1e-12) and residual < 1e-12
    assert np.abs(np.abs((vectors * basis[:, :8]).sum(axis=0)) - 1).max() < 1e-10
