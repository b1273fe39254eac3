"""Whitening against exact sums and the library's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from storeledger.llm import queries, whitening


def spread(values: list[float]) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 2.0, 2.0], [5.0, 1.0], [1e6, 3.0, 3.0, 1.0, 1e-3, 0.0, 0.0], [2.0, 1.0, 0.0], list(np.linspace(1, 2, 64)), [1.0] * 20 + [1 + 1e-9] * 20, [0.0] * 4])
def test_eigenvectors(values):
    a = spread(values)
    found, axes = whitening.eigenvectors(a)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(max(values), 1) * len(values))
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ axes, axes * found, atol=1e-12 * max(max(values), 1) * len(values))


def test_random_matrices_have_few_surprises():
    rng = np.random.default_rng(2)
    for n in range(2, 40):
        x = rng.standard_normal((n + 3, n)) * rng.exponential(size=n)
        a = x.T @ x
        found, axes = whitening.eigenvectors(a)
        assert np.allclose(a @ axes, axes * found, atol=1e-12 * found[0] * n)


def test_components_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = (rng.standard_normal((500, 12)) @ np.diag(np.linspace(0.3, 0.02, 12))).astype(np.float32)
    rows[:, 11] = 0.25  # no vector differs here
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] + [0.0] * 11), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(0, rows[0].tolist()), (None, rows[1].tolist())]
    spark.createDataFrame([(*r, 1) for r in table + odd], "vec_id long, embedding array<float>, n int").repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(1024 * np.array([r for _, r in table], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 8 * n and (got.n == n).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    exact = {i: int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(table, x, strict=True)}
    for k in range(8):
        part = got[got.component == k + 1]
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-9)
        one = {i: (w, d) for i, w, d in zip(part.vec_id, part.whitened, part.deviation, strict=True) if i == i}
        want = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(one[5][0] * want[5])
        assert all(abs(one[i][0] - sign * want[i]) < 1e-8 and one[i][1] == exact[i] for i in range(500))


def test_few_or_equal_vectors(spark, tmp_path):
    for name, rows in (("none", []), ("equal", [(1, [0.5, 1.0]), (2, [0.5, 1.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert queries.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
