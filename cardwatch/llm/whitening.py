"""Whitening: vectors projected on their leading principal components and scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import saved

# Entries are rounded down to this fraction of one and moved up, so that they are positive whole numbers.
STEPS = 64
ORIGIN = 1_000_000
# Larger entries can't be told apart as whole numbers of double precision.
_LARGEST = 2.0**40
# Components with a smaller share of the largest variance are rounding noise.
_NOISE = 1e-11


@dataclass
class Whitening:
    """``n`` distinct vectors with the sums of their entries, and components (columns) by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def scales(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by ``x``, its entries as whole numbers.

    Rows go when the vector is null, empty or holds an entry that is null, not
    finite or beyond 2^40.
    """
    usable = (F.size(column) > 0) & F.forall(
        column, lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST, F.lit(False))
    )
    x = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(ORIGIN).cast("long"))
    others = [F.col(name) for name in vectors.columns if name not in (column, "x")]
    return vectors.where(usable).select(*others, x.alias("x"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean; its whole part is taken off exactly first."""
    return (x - sums // n) - (sums % n) / n


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance of the projected vectors: every task sums the products of its own rows, and Spark adds them up."""
    width, size = projection.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _centred(_matrix(batch.column(0), width), n, sums) @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], names=["i", "row"])

    rows = fit.select("x").mapInArrow(products, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "part"))
    entries = rows.groupBy("i", "j").agg(F.sum("part").alias("total")).toPandas()
    covariance = np.zeros((size, size))
    covariance[entries["i"], entries["j"]] = entries["total"] / n
    return covariance


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder's reduction of a symmetric matrix: diagonal, side diagonal and the orthogonal change of base."""
    a, base = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        if length == 0:
            continue
        mirror[0] += length
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = -length
        base[:, k + 1 :] -= 2 * np.outer(base[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), base


def _count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sturm's count: how many eigenvalues lie below each value."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, below = np.ones_like(values), np.zeros(len(values), int)
    for entry, square in zip(diagonal, np.concatenate([[0.0], side**2])):
        pivot = entry - values - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, each by bisection down to neighbouring numbers."""
    reach = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0) + 1e-300
    low, high = np.full(count, -reach), np.full(count, reach)
    wanted = len(diagonal) - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= reach * 1e-17)):
            return middle
        above = _count_below(diagonal, side, middle) < wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Vectors come from inverse iteration.  Those of close eigenvalues would all
    run into the same direction, so each is kept at right angles to the
    earlier ones of its cluster.
    """
    diagonal, side, base = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, count)
    reach = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0)
    band = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    vectors, start, random = np.zeros((len(matrix), count)), 0, np.random.default_rng(7)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * reach:
            start = k
        # A shift beside the eigenvalue keeps the equations solvable.
        shifted = band - (value + 4 * np.finfo(float).eps * reach * (1 + k - start)) * np.eye(len(band))
        cluster, vector = vectors[:, start:k], random.standard_normal(len(band))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, base @ vectors


def fit_whitening(whole: DataFrame, count: int = 16) -> Whitening | None:
    """Principal components of the distinct vectors ``x``, at most ``count`` of them.

    Only sums by dimension and the covariance reach the Spark driver; their
    size follows the length of the vectors, not the rows.  That length is the
    most common one (the longest of several); other vectors take no part.
    Components without variance are left out, so there are fewer when the
    distinct vectors are few.  None for an empty table.
    """
    fit = saved(whole.select("x").distinct(), "whitening")
    widths = fit.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return None
    width, n = common
    fit = fit.where(F.size("x") == width)
    by_entry = fit.select(F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum("entry").alias("total"))
    sums = by_entry.orderBy("i").toPandas()["total"].to_numpy(np.int64)
    covariance = _covariance(fit, n, sums, np.eye(width))
    trace = float(np.trace(covariance))
    if trace == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    variances, components = leading_eigenvectors(covariance, min(count, width))
    kept = variances > _NOISE * variances[0]
    model = Whitening(n, sums, components[:, kept], variances[kept], variances[kept] / trace, 0.0)
    errors = _covariance(fit, n, sums, model.scales) - np.eye(kept.sum())
    model.identity_error = float(np.abs(errors).max())
    return model


def _squares(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (n x - sum)^2, exact: in whole numbers of 64 bits where they suffice."""
    differences = x * n - sums
    largest = int(np.abs(differences).max(initial=0))
    if largest**2 * x.shape[1] < 2**63:
        return pa.array((differences**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(d) ** 2 for d in row)) for row in differences], pa.decimal128(38, 0))


def apply_whitening(whole: DataFrame, model: Whitening, key: str) -> DataFrame:
    """``key``, ``deviation`` (n^2 times the squared distance from the mean, exact) and ``whitened`` for each row."""
    n, sums, scales = model.n, model.sums, model.scales
    kind = whole.schema[key].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(sums))
            whitened = _centred(x, n, sums) @ scales
            ends = np.arange(len(x) + 1, dtype=np.int32) * scales.shape[1]
            columns = [batch.column(0), _squares(x, n, sums), pa.ListArray.from_arrays(ends, whitened.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "deviation", "whitened"])

    fitting = whole.where(F.size("x") == len(sums)).select(key, "x")
    return fitting.mapInArrow(project, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")
