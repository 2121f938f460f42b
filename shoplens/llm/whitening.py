"""Whitening of embeddings: uncorrelated components of unit variance.

Means and the centred covariance are sums over all distinct vectors, made by every task for its own
rows and then added up by a few. The covariance is as large as the number of dimensions squared, so
its eigenvectors are found on one machine: Householder reflections make it tridiagonal, Sturm counts
close in on the leading eigenvalues, and inverse iteration gives their vectors, kept at right angles
where eigenvalues lie close together. Every task then projects its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vectors import matrix, usable_vectors

COMPONENTS = 16
STEP, OFFSET = 64, 1_000_000
MEETING_TASKS = 16


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ a @ q`` for a symmetric ``a``, and the orthogonal ``q``."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def eigenvalues_above(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each ``x``, by the signs of a Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    above, pivot = np.zeros(len(x), dtype=int), np.ones(len(x))
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        pivot = d - x - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    around = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    while ((middle := (low + high) / 2) > low).any() and (middle < high).any():
        right = eigenvalues_above(diagonal, off, middle) > np.arange(count)
        new = np.where(right, middle, low), np.where(right, high, middle)
        if (new[0] == low).all() and (new[1] == high).all():
            break
        low, high = new
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for its falling eigenvalues ``values``, as columns."""
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale, found = np.abs(whole).sum(axis=1).max(), np.empty((len(diagonal), 0))
    start = np.random.default_rng(0).uniform(0.5, 1, (len(values), len(diagonal)))
    for i, value in enumerate(values):
        cluster = found[:, values[:i] - value <= 1e-3 * scale]
        # a value of twice the precision beside the eigenvalue, so that the matrix can be inverted
        shifted = whole - (value + 2 * np.finfo(float).eps * scale) * np.eye(len(diagonal))
        v = start[i]
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            v /= np.linalg.norm(v)
            for _ in range(2):
                v = v - cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        found = np.column_stack([found, v])
    return found


def principal_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` leading eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector's largest entry is positive. Eigenvalues that rounding cannot tell from zero are left out.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    values = values[values > 4 * len(diagonal) * np.finfo(float).eps * max(np.trace(covariance), 0.0)]
    vectors = q @ eigenvectors(diagonal, off, values)
    largest = np.abs(vectors).argmax(axis=0)
    return values, vectors * np.sign(vectors[largest, np.arange(len(values))])


def _total(fit: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``work(x)``, a flat array of fixed length, over all blocks of rows ``x``; empty without rows."""

    def added(work: Callable[[np.ndarray], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    part = work(matrix(batch.column(0)))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

        return run

    by_task = fit.mapInArrow(added(work), f"total array<{kind}>")
    few = by_task.repartition(MEETING_TASKS).mapInArrow(added(lambda parts: parts.sum(axis=0)), by_task.schema).collect()
    return np.sum([np.array(r["total"]) for r in few], axis=0) if few else np.empty(0)


def _deviation(spread: np.ndarray) -> pa.Array:
    """Sums of squares of whole numbers, exact; null where one does not fit in 64 bits."""
    if (np.square(spread.astype(float)).sum(axis=1) < 2.0**62).all():
        return pa.array(np.square(spread).sum(axis=1))
    sums = [sum(v * v for v in row) for row in spread.tolist()]
    return pa.array([s if s < 2**63 else None for s in sums], pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` rows for every vector: its whitened coordinates.

    Entries count as whole numbers, 64 times their value, rounded down, plus a million. Means and
    covariance (divisor n) are those of the distinct vectors, so copies carry no more weight.

    ``component`` counts from 1 by falling variance, ``n`` is the number of distinct vectors,
    ``deviation`` the squared distance of n times the vector from the sum of all (null beyond 64
    bits), ``whitened`` the coordinate, ``explained`` the component's share of all variance and
    ``identity_error`` the largest entry by which the covariance of the results misses the identity.

    Vectors that are null, empty, of an unusual length or hold a null or non-finite entry have no
    rows. Rows with a missing or repeated key are kept as they are. Components without variance are
    left out, so fewer than two distinct vectors give an empty result, as does an empty table.
    Sums must fit in 64 bits. Other columns are not read.
    """
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * STEP) + OFFSET)
    good = usable_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    rows = good.select("key", whole.alias("x"))
    fit = rows.select("x").distinct().checkpoint()
    n, *sums = _total(fit, lambda x: np.array([len(x), *x.sum(axis=0)]), "long").tolist() or [0]
    sums, size = np.array(sums, dtype=np.int64), len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    covariance = _total(fit, lambda x: (centred(x).T @ centred(x)).ravel()).reshape(size, size) / max(n, 1)
    values, directions = principal_components(covariance, components) if n else (np.empty(0), np.empty((0, 0)))
    found, projection = len(values), directions / np.sqrt(values)
    result = _total(fit, lambda x: ((centred(x) @ projection).T @ (centred(x) @ projection)).ravel()) if found else np.empty(0)
    error = float(np.abs(result.reshape(found, found) / max(n, 1) - np.eye(found)).max(initial=0.0))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found and batch.num_rows:
                x, row = matrix(batch.column(1)), pa.array(np.repeat(np.arange(batch.num_rows), found))
                ones = np.ones(len(x))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(row), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)), _deviation(n * x - sums).take(row), pa.array((centred(x) @ projection).ravel()),
                    pa.array(np.outer(ones, explained).ravel()), pa.array(np.full(len(row), error)),
                ], ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"key {kind}, component int, n long, deviation long, whitened double, explained double, "
                                    "identity_error double").withColumnRenamed("key", key)
