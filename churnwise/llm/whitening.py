"""Whitening of embedding vectors.

Two passes over the vectors give their exact sums and the scatter of the centred
vectors, a matrix as wide as one vector.  Pivoted Cholesky factors the scatter;
one-sided Jacobi then rotates the columns of the triangular factor until they
are orthogonal.  Their squared norms are the eigenvalues and their directions the
components.  The scatter is never squared or multiplied out again, so small
eigenvalues keep their relative precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from churnwise.llm.vectors import array_total, matrix_of

SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """``components`` has a row per component, by falling eigenvalue.  The mean
    is ``centre + rest``; whole numbers keep it to full precision in two parts."""

    n: int
    sums: list[int | float]
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre).astype(np.float64) - self.rest

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.eigenvalues)


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, is not empty, and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scatter(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of all vectors of ``rows``, a single column, once ``centred``."""
    upper = np.triu_indices(width)
    matrix = np.zeros((width, width))
    matrix[upper] = array_total(rows, lambda vectors: ((own := centred(vectors)).T @ own)[upper], "double")
    return matrix + np.triu(matrix, 1).T


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and lower triangular ``factor`` with ``matrix[order][:, order] = factor @ factor.T``.

    The largest remaining diagonal entry is taken next.  The factor has as many columns as the matrix has rank."""
    size = len(matrix)
    order, left = np.arange(size), np.diag(matrix).astype(np.float64)
    factor = np.zeros((size, size))
    enough = size * np.finfo(np.float64).eps * left.max(initial=0.0)
    for k in range(size):
        best = k + int(left[order[k:]].argmax())
        order[[k, best]], factor[[k, best]] = order[[best, k]], factor[[best, k]]
        pivot = matrix[order[k], order[k]] - factor[k, :k] @ factor[k, :k]
        if pivot <= enough:
            return order, factor[:, :k]
        factor[k, k] = np.sqrt(pivot)
        factor[k + 1 :, k] = (matrix[order[k + 1 :], order[k]] - factor[k + 1 :, :k] @ factor[k, :k]) / factor[k, k]
        left[order[k + 1 :]] -= factor[k + 1 :, k] ** 2
    return order, factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.  Each round turns disjoint pairs together; a sweep meets every pair."""
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    seats = np.arange(columns.shape[1])
    precision = 4 * np.finfo(np.float64).eps
    for _ in range(SWEEPS):
        largest = 0.0
        for _ in range(len(seats) - 1):
            i, j = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(ab) / np.sqrt(np.maximum(aa * bb, np.finfo(np.float64).tiny))
            largest = max(largest, cosine.max(initial=0.0))
            turn = cosine > precision
            half = np.where(turn, (bb - aa) / np.where(turn, 2 * ab, 1.0), 0.0)
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            c = 1 / np.hypot(1.0, tangent)
            s = c * tangent
            columns[:, i], columns[:, j] = c * a - s * b, s * a + c * b
            seats[1:] = np.roll(seats[1:], 1)
        if largest <= len(factor) * precision:
            return columns[:, : factor.shape[1]]
    raise ArithmeticError("the columns did not become orthogonal")


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", most: int | None = None) -> Whitening:
    """Learn the mean and the ``most`` (default: all) strongest components of all usable vectors.

    Vectors that are null or empty or hold a null or non-finite number are left
    out, and so are those whose length is not the most common one (of equally
    common ones, the greatest).  Directions without variance are no components;
    without any usable vector there are none.  Other columns are ignored.
    """
    rows = vectors.where(is_usable(F.col(vector_col))).select(F.col(vector_col).alias("vector"))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        none = np.zeros(0)
        return Whitening(0, [], none, none, np.zeros((0, 0)), none, 0.0)
    width, n = common
    rows = rows.where(F.size("vector") == width)
    whole = dict(vectors.dtypes)[vector_col] in ("array<bigint>", "array<int>", "array<smallint>", "array<tinyint>")
    kind = np.int64 if whole else np.float64
    sums = array_total(rows, lambda own: own.sum(axis=0, dtype=kind), "long" if whole else "double").tolist()
    centre = np.array([s // n for s in sums], dtype=kind)
    rest = np.array([(s - int(c) * n) / n if whole else s / n - c for s, c in zip(sums, centre)])
    mean = Whitening(n, sums, centre, rest, np.zeros((0, width)), np.zeros(0), 0.0)
    matrix = scatter(rows, mean.centred, width)
    order, factor = pivoted_cholesky(matrix)
    columns = orthogonal_columns(factor)
    norms = np.linalg.norm(columns, axis=0)
    strongest = np.argsort(-norms, kind="stable")[: min(factor.shape[1], most or width)]
    components = np.zeros((len(strongest), width))
    components[:, order] = (columns[:, strongest] / norms[strongest]).T
    return Whitening(n, sums, centre, rest, components, norms[strongest] ** 2 / n, float(np.trace(matrix)) / n)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", whitened_col: str = "whitened") -> DataFrame:
    """Keep the rows that the model could be fitted on and add ``whitened_col``: uncorrelated coordinates of variance one.

    All columns stay; one that is already called ``whitened_col`` is replaced.
    """

    @arrow_udf("array<double>")
    def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            values = model.whitened(matrix_of(column)) if len(column) else np.zeros((0, len(model.eigenvalues)))
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    vector = F.col(vector_col)
    return vectors.where(is_usable(vector) & (F.size(vector) == len(model.centre))).withColumn(whitened_col, whitened(vector))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, measured over all of them."""
    size = len(model.eigenvalues)
    if not size:
        return 0.0
    rows = whiten(vectors, model, vector_col, "whitened").select("whitened")
    mean = array_total(rows, lambda own: own.sum(axis=0), "double") / model.n
    return float(np.abs(scatter(rows, lambda own: own - mean, size) / model.n - np.eye(size)).max())


def whitened_coordinates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 32) -> DataFrame:
    """Whiten whole-number vectors and return one row per vector and component.

    ``<id_col>, component`` (from 1), ``n`` (vectors), ``deviation`` (squared
    distance from the mean times ``n`` squared, exact; a query that exceeds a
    long fails), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``.  Ids may be missing or repeated.
    """
    model = fit_whitening(vectors, vector_col, most)
    error = identity_error(vectors, model, vector_col)
    off = F.zip_with(F.col(vector_col), F.array(*map(F.lit, model.sums)).cast("array<long>"), lambda x, total: x * F.lit(model.n).cast("long") - total)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda sum_, x: sum_ + x * x)
    explained = F.array(*(F.lit(float(e / model.variance)) for e in model.eigenvalues)).cast("array<double>")
    return (
        whiten(vectors, model, vector_col, "_whitened")
        .select(F.col(id_col), deviation.alias("deviation"), F.posexplode("_whitened").alias("at", "whitened"))
        .select(
            id_col, (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
            "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
