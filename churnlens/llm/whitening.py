"""Embedding whitening: vectors on their leading principal components, each scaled to unit variance.

1. Tasks add up the distinct vectors and then their products about the common mean, so only a matrix of the dimensions
   reaches the driver, however many vectors there are. Copies of a vector count once and cannot pull the components.
2. Householder reflections turn the covariance into a tridiagonal matrix. Sturm counts, the number of eigenvalues below a
   value, find the leading ones by bisection. Inverse iteration gives their vectors, and vectors of close eigenvalues
   are kept orthogonal.
3. The components travel to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.vectors import matrix, usual_dimensions, whole_vectors
from churnlens.operators.arrays import sum_arrays
from churnlens.sources.tables import table_path

#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
_LONG_LIMIT = float(2**63)


class Whitening(NamedTuple):
    """What a fit learns: `sums` per dimension over `n` distinct vectors, unit `components` by falling `variances`."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.variances)


# ---------------------------------------------------------------- eigenvectors


def tridiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal, and the unit vectors of the Householder reflections that lead there."""
    a, mirrors = np.array(a, dtype=float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.copysign(np.linalg.norm(v), v[0])
        v[0] += length
        if length:
            v /= np.linalg.norm(v)
            rest = a[k + 1 :, k + 1 :]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] = -length
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, value: float) -> int:
    """How many eigenvalues of the tridiagonal matrix are below `value`: the negative pivots of its factorisation."""
    tiny = np.finfo(float).tiny
    below, pivot = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *(off * off).tolist()]):
        pivot = d - value - e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, each bisected until the interval holds no further number."""
    reach = np.abs(diagonal) + np.concatenate(([0.0], np.abs(off))) + np.concatenate((np.abs(off), [0.0]))
    found = []
    for rank in range(count):
        low, high = -reach.max() - 1.0, (found[-1] if found else reach.max() + 1.0)
        while low < (middle := (low + high) / 2) < high:
            if count_below(diagonal, off, middle) >= len(diagonal) - rank:
                high = middle
            else:
                low = middle
        found.append(high)
    return np.array(found)


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = float(np.abs(a).max(initial=0.0)) or 1.0
    diagonal, off, mirrors = tridiagonalise(a / scale)
    values = leading_eigenvalues(diagonal, off, min(count, len(a)))
    band = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    start, vectors = np.random.default_rng(0), []
    for i, value in enumerate(values):
        # Slightly off the eigenvalue, so that the system can be solved; the error shrinks by that factor each time.
        shifted = band - (value + (i + 1) * 4 * np.finfo(float).eps * max(1.0, abs(values[0]))) * np.eye(len(a))
        near = [w for w, other in zip(vectors, values) if abs(other - value) <= CLUSTER * abs(values[0])]
        v = start.standard_normal(len(a))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for w in [*near, *near]:
                v -= (w @ v) * w
        vectors.append(v / np.linalg.norm(v))
    columns = np.array(vectors).reshape(-1, len(a)).T.copy()
    for k in range(len(mirrors) - 1, -1, -1):
        columns[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ columns[k + 1 :])
    return values * scale, columns


# ---------------------------------------------------------------- sums over all vectors


def _covariance(vectors: DataFrame, n: int, dimensions: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, with divisor `n`, of what `centred` makes of the vectors; its mean must be 0."""

    def products(part: pa.RecordBatch) -> np.ndarray:
        y = centred(matrix(part.column(0), dimensions))
        return y.T @ y

    return sum_arrays(vectors, products) / n


def fit_whitening(whole: DataFrame, components: int, dimensions: int) -> tuple[Whitening | None, float]:
    """Learns from each distinct `x` once. Also returns how far the covariance of the whitened vectors is from the identity.

    Directions without variance give no component. Without vectors there is no fit.
    """
    distinct = whole.select("x").distinct().persist()
    try:
        sums_and_rows = sum_arrays(distinct, lambda part: np.append(matrix(part.column(0), dimensions).sum(axis=0), part.num_rows))
        if sums_and_rows is None:
            return None, 0.0
        sums, n = sums_and_rows[:-1], int(sums_and_rows[-1])
        covariance = _covariance(distinct, n, dimensions, lambda x: x - sums / n)
        variances, columns = leading_components(covariance, components)
        some = variances > 1e-12 * max(np.trace(covariance), 1e-300)
        fit = Whitening(n, sums, columns[:, some], variances[some], float(np.trace(covariance)))
        error = np.abs(_covariance(distinct, n, dimensions, fit.apply) - np.eye(some.sum())).max(initial=0.0)
        return fit, float(error)
    finally:
        distinct.unpersist()


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over the dimensions of (n x - S)^2, exact; NULL where it exceeds a long."""
    # Whole numbers wrap around, so the sum is right whenever it fits.
    exact = ((x * np.int64(n) - sums) ** 2).sum(axis=1)
    rough = ((x.astype(float) * n - sums) ** 2).sum(axis=1)
    return pa.array(exact, mask=rough >= _LONG_LIMIT)


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 4) -> DataFrame:
    """Every usable vector on up to `components` leading components, one row each.

    Returns `key`, `component` (from 1), `n` (distinct vectors), `deviation` (squared, see `squared_deviations`), `whitened`,
    `explained` (the component's share of all variance) and `identity_error`. Vectors that are NULL, hold NULL or non-finite
    entries, or differ from the usual length, have no rows; repeated rows are projected each. Other columns are ignored.
    """
    whole = whole_vectors(vectors, key, column)
    dimensions = usual_dimensions(whole)
    whole = whole.where(F.size("x") == dimensions)
    fit, error = fit_whitening(whole, components, dimensions) if dimensions else (None, 0.0)
    schema = vectors.select(key, *[F.lit(None).cast(t).alias(c) for c, t in _RESULT.items()]).schema

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if fit is None or not part.num_rows:
                continue
            x, size = matrix(part.column(1), dimensions), len(fit.variances)
            rows = np.repeat(np.arange(len(x)), size)
            columns = [
                part.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fit.n)),
                squared_deviations(x, fit.n, fit.sums).take(pa.array(rows)),
                pa.array(fit.apply(x).ravel()),
                pa.array(np.tile(fit.variances / fit.total_variance, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return whole.mapInArrow(batches, schema)


_RESULT = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The table `embeddings` of the folder `source` on its four leading components."""
    return whiten(spark.read.parquet(table_path(source, "embeddings")))
