"""Whitening of embeddings: uncorrelated components of variance 1, the leading ones first.

Spark sums the distinct vectors and their centred products; what reaches the driver has the size of one
vector or of the covariance, however many rows there are. There the covariance is brought to
tridiagonal form, bisection finds its leading eigenvalues and inverse iteration their vectors. Every
row is then projected where it lies.

Vectors are whole numbers (see ``fixed_point``), so equal ones are equal exactly, and sums and
differences from the mean carry no rounding error, however far the mean is from 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.plans.stage import stage_table

LARGEST = 1e12  # entries beyond this have no exact fixed-point form
LEAST_SHARE = 1e-11  # of the largest eigenvalue; what is below is rounding error, not variance
BLOCK = 4096  # rows multiplied at once


def fixed_point(vector: Column, scale: float, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of every entry; null if the vector can't be used.

    That is a null or empty vector, or one with an entry that is null, not finite or beyond 1e12.
    """
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) * scale < LARGEST), F.lit(False)))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


# --- Leading eigenvectors of a symmetric matrix -------------------------------------------------

def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections (Householder) that give a similar tridiagonal matrix."""
    a = matrix.astype(float).copy()
    off, mirrors = np.zeros(max(len(a) - 1, 0)), []
    for k in range(len(a) - 1):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        off[k] = -np.copysign(length, v[0])
        v[0] -= off[k]
        size = np.linalg.norm(v)
        v = v / size if size > 0 else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        mirrors.append(v)
    return np.diag(a).copy(), off, mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative pivots of a Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float((off * off).max(initial=0)))
    pivot, below = np.ones(len(x)), np.zeros(len(x), int)
    for d, e in zip(diagonal, np.append(0, off)):
        pivot = d - x - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until its bounds meet."""
    n = len(diagonal)
    reach = np.abs(np.append(0, off)) + np.abs(np.append(off, 0))
    place = n - 1 - np.arange(min(count, n))  # of each in rising order
    low, high = np.full(len(place), (diagonal - reach).min()), np.full(len(place), (diagonal + reach).max())
    high += np.spacing(np.abs(high)) * n
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) y = right by elimination with row exchanges."""
    n = len(diagonal)
    small = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    rows, y = [], right.astype(float).tolist()
    d, e = (diagonal - shift).tolist(), [*off.tolist(), 0.0]
    a, b, c = d[0], e[0], 0.0  # the row that is being eliminated: its entries from the diagonal on
    for k in range(n - 1):
        x, z, u = e[k], d[k + 1], e[k + 1]
        if abs(x) > abs(a):
            a, b, c, x, z, u = x, z, u, a, b, c
            y[k], y[k + 1] = y[k + 1], y[k]
        a = a or small
        factor = x / a
        rows.append((a, b, c))
        y[k + 1] -= factor * y[k]
        a, b, c = z - factor * b, u - factor * c, 0.0
    rows.append((a if abs(a) > small else small, 0.0, 0.0))
    y += [0.0, 0.0]
    for k in reversed(range(n)):
        a, b, c = rows[k]
        y[k] = (y[k] - b * y[k + 1] - c * y[k + 2]) / a
    return np.array(y[:n])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit vectors as columns.

    Inverse iteration starts each vector at random. Vectors of close eigenvalues are made orthogonal
    to each other after every step, as they would fall together otherwise.
    """
    diagonal, off, mirrors = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    n, norm, random = len(diagonal), max(np.abs(values).max(), np.finfo(float).tiny), np.random.default_rng(5)
    vectors = np.zeros((n, len(values)))
    cluster, shift = 0, values[0]
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            cluster = k
        # Equal eigenvalues get slightly different shifts, so that the solutions differ.
        shift = value if k == cluster else min(value, shift - 4 * np.finfo(float).eps * norm)
        y = random.standard_normal(n)
        for _ in range(5):
            y = solve_shifted(diagonal, off, shift, y / np.abs(y).max())
            y /= np.abs(y).max()
            for _ in range(2):
                y -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ y)
            y /= np.linalg.norm(y)
        vectors[:, k] = y
    for k, v in reversed([*enumerate(mirrors)]):
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


# --- Fitting and projecting on Spark ------------------------------------------------------------

@dataclass
class Whitening:
    """``components`` has one unit vector a column; ``explained`` is each one's share of the variance."""

    n: int  # distinct vectors
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """n times the difference of each vector from the mean, exact."""
        return x * np.int64(self.n) - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.from_mean(x) / self.n) @ (self.components / np.sqrt(self.variances))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed_products(distinct: DataFrame, width: int, prepare) -> np.ndarray:
    """The sum of ``y y'`` over all rows, y = ``prepare(x)``; tasks send one matrix each."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                y = prepare(_matrix(batch.column(0).slice(low, BLOCK), width))
                total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist())], names=["i", "row"])

    rows = distinct.mapInArrow(multiply, "i long, row array<double>")
    size = len(prepare(np.zeros((1, width), np.int64))[0])
    found = rows.groupBy("i").agg(F.array(*[F.sum(F.col("row")[j]) for j in range(size)]).alias("row")).orderBy("i").collect()
    return np.array([r["row"] for r in found])


def fit_whitening(vectors: DataFrame, components: int = 16, vector_col: str = "x") -> Whitening | None:
    """Learn the leading ``components`` from each distinct vector (array<long>) once.

    Null vectors are left out. If lengths differ, those of the most frequent length count (the longer
    one on a tie). Components without variance are left out, so there may be fewer; without any, the
    result is None. Copies are dropped by a grouping that starts before the shuffle.
    """
    rows = vectors.select(F.col(vector_col).alias("x")).filter("x is not null")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return None
    width = usual["width"]
    distinct = stage_table(rows.filter(F.size("x") == width).distinct(), "distinct_vectors")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(width, np.int64), 0
        for batch in batches:
            total += _matrix(batch.column(0), width).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total), pa.array(np.full(width, n))],
                                         names=["i", "total", "n"])

    sums = distinct.mapInArrow(add, "i long, total long, n long").groupBy("i") \
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect()
    n, empty = sums[0]["n"], np.zeros(0)
    model = Whitening(n, np.array([r["total"] for r in sums], np.int64), empty, empty, empty)
    covariance = _summed_products(distinct, width, lambda x: model.from_mean(x) / n) / n
    trace = float(np.trace(covariance))
    if trace <= 0:
        return None
    values, found = leading_eigenvectors(covariance, components)
    real = values > LEAST_SHARE * values[0]
    model.components, model.variances, model.explained = found[:, real], values[real], values[real] / trace
    whitened = _summed_products(distinct, width, model.project) / n
    model.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """``vec_id``, ``whitened`` (array of components) and ``deviation`` of every row that has a vector.

    The deviation is the squared distance from the mean, times the squared number of distinct vectors:
    a whole number without rounding, or null where it exceeds a long. Rows whose vector is null or of
    another length are left out; repeated rows and rows without an id are kept. Other columns are ignored.
    """
    width = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                x = _matrix(part.column(1), width)
                y, apart = model.project(x), model.from_mean(x)
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), pa.array(y.ravel())),
                     pa.array((apart * apart).sum(axis=1), mask=~fits)], names=["vec_id", "whitened", "deviation"])

    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x")).filter(F.size("x") == width)
    return rows.mapInArrow(project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation long")
