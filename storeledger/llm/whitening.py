"""Whitening of embeddings by spectral divide and conquer.

Sums and covariances are added up by Spark, a part from each task, so only
matrices as wide as a vector is long reach the driver. There the covariance is
taken apart: the polar decomposition of the covariance less a shift is the sign of
each eigenvalue's distance from the shift. That gives projectors on the eigenvectors
above and below it, hence two smaller matrices, and so on down to single
components. Polar decompositions come from the QDWH iteration, which needs nothing
but QR factorisations and at most about seven rounds.

The leading components, divided by their standard deviations, are then broadcast
and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without zero eigenvalues,
    by dynamically weighted Halley iterations in their QR form."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # no singular value that counts is below
    for _ in range(20):
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        first = sqrt(1 + d) + 0.5 * sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * sqrt(1 + d)), 0))
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.concatenate([sqrt(third) * x, np.eye(n)]))
        new = second / third * x + (first - second / third) / sqrt(third) * q[:n] @ q[n:].T
        change = np.linalg.norm(new - x)
        x = (new + new.T) / 2
        low = min(low * (first + second * low**2) / (1 + third * low**2), 1.0)
        if change < 10 * _EPS ** (1 / 3) and 1 - low < 10 * _EPS:
            break
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns: ``rank`` that span the projector's range, then the rest.

    The columns with the largest remainders are taken first; two rounds of
    factorising make up for what rounding leaves.
    """
    rest, chosen = projector.copy(), []
    for _ in range(rank):
        i = int(np.argmax(np.einsum("ij,ij->j", rest, rest)))
        v = rest[:, i] / np.linalg.norm(rest[:, i])
        rest -= np.outer(v, v @ rest)
        chosen.append(v)
    q, _ = np.linalg.qr(projector @ np.stack(chosen, axis=1))
    q, _ = np.linalg.qr(q, mode="complete")
    return q


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    whole = np.linalg.norm(a)

    def split(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, middle = len(part), np.trace(part) / len(part)
        off = np.linalg.norm(part - middle * np.eye(n))
        if n == 1 or off <= 4 * n * _EPS * whole:
            return np.diag(part).copy(), np.eye(n)
        # The mean lies strictly between the eigenvalues. A shift that hits one of
        # them leaves no clean projector, and the next one is a little further.
        for step in (0.0, 1e-3, -1e-3, 1e-2, -1e-2, 0.03, -0.03, 0.1, -0.1):
            sign = polar_factor(part - (middle + step * off / sqrt(n)) * np.eye(n))
            above = (np.trace(sign) + n) / 2
            rank = round(above)
            if 0 < rank < n and abs(above - rank) < 1e-8:
                break
        else:
            raise ArithmeticError("no shift separates the eigenvalues")
        q = _basis((sign + np.eye(n)) / 2, rank)
        turned = q.T @ part @ q
        values, vectors = zip(*(split((x + x.T) / 2) for x in (turned[:rank, :rank], turned[rank:, rank:])), strict=True)
        return np.concatenate(values), np.concatenate([q[:, :rank] @ vectors[0], q[:, rank:] @ vectors[1]], axis=1)

    values, vectors = split((a + a.T) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _strips(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(matrix), dtype=np.int32)), pa.array(list(matrix))], names=["i", "row"])


def _scatter(centre: np.ndarray, turn: np.ndarray):
    """A task's sum of outer products of its centred and turned vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = (_rows(batch.column(0)).astype(float) - centre) @ turn
                total = x.T @ x + (0 if total is None else total)
        if total is not None:
            yield _strips(total)
    return run


def _add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(_rows(batch.column("row")).sum(axis=0) for batch in batches)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total])], names=["i", "row"])


def covariance(vectors: DataFrame, column: str, count: int, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The covariance of ``(vector - centre) @ turn``, whose mean is zero."""
    parts = vectors.select(column).mapInArrow(_scatter(centre, turn), "i int, row array<double>")
    # One row for each dimension.
    rows = parts.groupBy("i").applyInArrow(_add, "i int, row array<double>").toArrow().sort_by("i")
    return np.array(rows["row"].to_pylist()) / count


@dataclass
class Whitening:
    """What a table of vectors was found to be, and how to whiten them."""

    count: int
    sums: list              # of each dimension
    values: np.ndarray      # of the components kept, falling
    axes: np.ndarray        # their eigenvectors as columns
    variance: float         # of all dimensions together
    error: float            # largest difference of the whitened covariance from the identity


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has only finite entries, at least one.

    If lengths differ, only vectors of the commonest length count, the longest of
    equally common ones.
    """
    entry = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    found = vectors.where(F.size(column) > 0).where(F.forall(column, entry))
    sizes = found.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    return found.where(F.size(column) == (sizes[0].n if sizes else 0))


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Find the leading components of usable vectors; None without any vector.

    Directions in which the vectors don't differ have no component, so there may
    be fewer than asked for.
    """
    sums = [r.s for r in vectors.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("s"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()]
    if not sums:
        return None
    count = vectors.count()
    centre = np.array([s / count for s in sums])
    matrix = covariance(vectors, column, count, centre, np.eye(len(sums)))
    values, axes = eigenvectors(matrix)
    kept = int(np.count_nonzero(values[:components] > len(sums) * 100 * _EPS * max(values[0], 0)))
    values, axes = values[:kept], axes[:, :kept]
    error = 0.0
    if kept:
        error = float(np.abs(covariance(vectors, column, count, centre, axes / np.sqrt(values)) - np.eye(kept)).max())
    return Whitening(count, sums, values, axes, float(np.trace(matrix)), error)


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with an array of their whitened components, the leading one first."""
    # As many numbers as a few vectors have.
    shared = vectors.sparkSession.sparkContext.broadcast((np.array([s / model.count for s in model.sums]), model.axes / np.sqrt(model.values)))

    @F.arrow_udf("array<double>")
    def turned(column: pa.Array) -> pa.Array:
        centre, turn = shared.value
        found = (_rows(column).astype(float) - centre) @ turn if len(column) else np.zeros((0, turn.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * turn.shape[1]), pa.array(found.ravel()))

    return vectors.withColumn(name, turned(F.col(f"`{column}`")))
