"""Whitened principal components of embeddings, from exact sums and refined eigenvectors.

The covariance is gathered in one pass over the distinct vectors.  Its eigenvectors start in
single precision, which is cheap, and are then corrected by a few matrix multiplications in
extended precision.  Each correction squares the error.  The vectors of eigenvalues that lie
too close together for that are corrected as a group, and the group's own small eigenproblem
is then solved at the scale of its width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.llm.lattice import REAL, WHOLE, exact, largest, matrix, summed, whole_components
from payoutwatch.session import staged

# Eigenvalues closer than this share of the matrix's norm form a group.
CLOSE = 1e-6
# Corrections end when none exceeds this, as its square then vanishes, or after so many.
SETTLED = 1e-10
CORRECTIONS = 12

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``, with orderly eigenvalues.

    Returns the vectors by falling eigenvalue, whether each eigenvalue is told apart from
    the next one, and the size of the largest correction.
    """
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    unsure = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
    gaps = values - values[:, None]
    apart = np.abs(gaps) > max(unsure, CLOSE * np.linalg.norm(a))
    change = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    order = np.argsort(-values, kind="stable")
    return (x + x @ change)[:, order], np.diag(apart[np.ix_(order, order)], 1), float(np.abs(change).max())


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale = np.abs(a).max() or 1.0
    a = (a / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        x, apart, change = corrected(a, x)
        if change <= SETTLED:
            break
    for group in np.split(np.arange(len(a)), np.flatnonzero(apart) + 1):
        if len(group) > 1:
            inner = x[:, group].T @ a @ x[:, group]
            inner -= np.eye(len(group)) * np.trace(inner) / len(group)
            turn = np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(np.float64))[1]
            x[:, group] = x[:, group] @ turn[:, ::-1]
    x += x @ (np.eye(len(a)) - x.T @ x) / 2
    return (np.diag(x.T @ a @ x) * scale).astype(np.float64), x.astype(np.float64)


def from_mean(x: np.ndarray, total: np.ndarray, n: int) -> np.ndarray:
    """``n * x - total``, exact: how far each component lies from its mean, times ``n``."""
    return exact(x, n * largest(x) + largest(total)) * n - total


def whitened_components(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's first whitened principal components, one per row, with checks of the fit.

    Components are taken as whole multiples of 1/256.  The fit counts equal vectors once.
    ``deviation`` is the exact squared distance from the mean, times ``n`` squared (null if
    beyond a long); ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened fit is from the identity.

    Null vectors, those with null or non-finite components and those of another length than
    most (the longer if equally many) are left out.  Where the fit doesn't vary, ``whitened``
    is null.  An empty table gives no rows.
    """
    rows = whole_components(embeddings)
    fit = staged(rows.select("x").distinct(), "vectors")
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    size, n = lengths
    rows, fit = (df.where(F.size("x") == size) for df in (rows, fit))

    def sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = matrix(batch.column("x"))
        yield 0, exact(x, len(x) * largest(x)).sum(axis=0)

    sum_list = summed(fit, WHOLE, sums).get(0, [])
    total = np.array(sum_list, np.int64 if max(map(abs, sum_list), default=0) < 1 << 62 else object)

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        centred = (from_mean(matrix(batch.column("x")), total, n) / n).astype(np.float64)
        yield from enumerate(centred.T @ centred)

    covariance = np.array([row for _, row in sorted(summed(fit, REAL, products).items())]).reshape(size, size) / n
    values, vectors = eigenvectors(covariance) if size else (np.zeros(0), np.zeros((0, 0)))
    values, vectors = values[:components], vectors[:, :components]
    spread = float(np.trace(covariance))
    varies = values > spread * size * np.finfo(np.float64).eps
    scaled = vectors[:, varies] / np.sqrt(values[varies])

    def whitened_products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        # Distances from the mean add up to zero exactly, so these are centred already.
        white = (from_mean(matrix(batch.column("x")), total, n) / n).astype(np.float64) @ scaled
        yield from enumerate(white.T @ white)

    error = None
    if varies.any():
        found = np.array([row for _, row in sorted(summed(fit, REAL, whitened_products).items())]) / n
        error = float(np.abs(found - np.eye(len(found))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            distance = from_mean(matrix(batch.column("x")), total, n)
            white = np.full((len(distance), k), np.nan)
            white[:, varies] = (distance / n).astype(np.float64) @ scaled
            squares = (exact(distance, size * largest(distance) ** 2) ** 2).sum(axis=1)
            squares = [int(s) if s < 1 << 63 else None for s in squares]
            ids = np.repeat(np.arange(len(distance)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(ids)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(distance))),
                pa.array(np.full(len(ids), n)), pa.array(squares, pa.int64()).take(pa.array(ids)),
                pa.array(white.ravel(), from_pandas=True),
                pa.array(np.tile(values / spread if spread else np.full(k, np.nan), len(distance)), from_pandas=True),
                pa.array([error] * len(ids), pa.float64()),
            ], RESULT_NAMES)

    return rows.mapInArrow(project, RESULT)


RESULT_NAMES = [column.split()[0] for column in RESULT.split(", ")]
