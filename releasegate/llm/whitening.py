"""Whitening of embedding vectors by precisely computed principal components.

1. Spark sums the vectors, then the products of their centred entries: one small
   matrix for each task, added up by row. Entries are whole numbers, centred at the
   nearest whole number to their mean, so the sums don't depend on how the rows are
   spread and nothing cancels.
2. The eigenvectors of the covariance are found in single precision and refined in
   double precision by matrix multiplications (Ogita and Aishima's iteration), which
   doubles the number of right digits each time. Eigenvalues too close together for
   that are told apart by a small eigenproblem of their own.
3. Each vector is projected on the leading components and scaled to unit variance.

The covariance matrix of all dimensions is held by the process that starts the job:
8 MB for vectors of 1,000 entries, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import saved

COMPONENTS = 8
# An entry c becomes the whole number floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
# Each refinement doubles the right digits: 7, 14, then all of them.
MOST_REFINEMENTS = 12


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``axes`` has a column for each component."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @property
    def dims(self) -> int:
        return len(self.sums)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    return np.floor(SCALE * _matrix(column, dims)).astype(np.int64) + OFFSET


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors with finite entries only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return doubles.where(F.col("embedding").isNotNull() & finite)


def _products(rows: DataFrame, column: str, centre: np.ndarray, whole: bool) -> np.ndarray:
    """Sums of products of all pairs of entries of ``[column - centre, 1]``: the
    last row holds the sums of the entries, its last element the number of rows."""
    dims = len(centre)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            values = _whole(batch.column(0), dims) if whole else _matrix(batch.column(0), dims)
            block = np.column_stack([values - centre, np.ones(len(values))])
            total += block.T @ block
        yield pa.RecordBatch.from_arrays([pa.array(range(dims + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["place", "sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, sums in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), dims + 1), strict=True):
                totals[place] = totals.get(place, 0) + sums
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(totals.values(), pa.list_(pa.float64()))], ["place", "sums"])

    shape = "place int, sums array<double>"
    found = rows.select(column).mapInArrow(multiply, shape).repartition("place").mapInArrow(add, shape).collect()
    return np.array([row["sums"] for row in sorted(found, key=lambda row: row["place"])]).reshape(-1, dims + 1)


def _covariance(products: np.ndarray) -> np.ndarray:
    sums, n = products[-1, :-1], products[-1, -1]
    return (products[:-1, :-1] - np.outer(sums, sums) / n) / n


def _refined(matrix: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, float]:
    """One refinement of approximate eigenvectors, and the size of its largest correction."""
    lack = np.eye(len(matrix)) - axes.T @ axes
    inner = axes.T @ matrix @ axes
    values = np.diag(inner) / (1 - np.diag(lack))
    noise = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(matrix, 2) * np.linalg.norm(lack, 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > noise
    correction = np.where(apart, (inner + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    axes = axes + axes @ correction
    # Vectors of one cluster span the right space but are mixed up within it.
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > noise) + 1):
        if len(cluster) > 1:
            part = axes[:, cluster]
            shifted = part.T @ (matrix @ part - values[cluster].mean() * part)
            axes[:, cluster] = part @ np.linalg.eigh((shifted + shifted.T) / 2)[1]
    return axes, float(np.abs(correction).max())


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as
    columns, to double precision."""
    size = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / size
    axes = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    for _ in range(MOST_REFINEMENTS):
        axes, correction = _refined(matrix, axes)
        if correction < len(matrix) * np.finfo(np.float64).eps:
            break
    axes += axes @ (np.eye(len(matrix)) - axes.T @ axes) / 2
    axes /= np.linalg.norm(axes, axis=0)
    values = np.einsum("ij,ij->j", axes, matrix @ axes)
    order = np.argsort(-values)
    return values[order] * size, axes[:, order]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from all usable vectors of ``vectors (vec_id, embedding)``.

    Vectors of the most frequent length take part (of equally frequent lengths, the
    greatest). Components without variance can't be scaled and are left out. Without
    usable vectors the result is None.
    """
    whole = F.floor(SCALE * F.col("c")).cast("long") + OFFSET
    totals = (
        _usable(vectors).select(F.size("embedding").alias("dims"), F.posexplode("embedding").alias("place", "c"))
        .groupBy("dims", "place").agg(F.count("*").alias("n"), F.sum(whole).alias("total")).collect()
    )
    if not totals:
        return None
    n, dims = max((row["n"], row["dims"]) for row in totals)
    sums = [row["total"] for row in sorted(totals, key=lambda row: row["place"]) if row["dims"] == dims]
    centre = np.array([round(s / n) for s in sums], np.int64)
    covariance = _covariance(_products(_usable(vectors).where(F.size("embedding") == dims), "embedding", centre, whole=True))
    variances, axes = eigenvectors(covariance)
    varied = min(components, int((variances > dims * np.finfo(np.float64).eps * variances[0]).sum()))
    return Whitening(n, np.array(sums, np.int64), variances[:varied], axes[:, :varied], variances[:varied] / np.trace(covariance))


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Whitened form of every usable vector of ``vectors (vec_id, embedding)``.

    Returns ``vec_id``, ``whitened`` (a value for each component) and ``deviation``
    (n squared times the squared distance from the mean, exactly, in whole units).
    Other columns are ignored. Vectors that are null, hold a null or non-finite entry
    or have another length than the fitted ones are left out. Repeated rows and ids
    each get their row. An empty table gives an empty result.
    """
    shape = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], shape)
    n, sums, dims = fitted.n, fitted.sums, fitted.dims
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = (sums - n * centre) / n
    scaled = fitted.axes / np.sqrt(fitted.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = _whole(batch.column("embedding"), dims) - centre
            distances = offsets * n - (sums - n * centre)
            if dims * float(np.abs(distances).max(initial=0)) ** 2 >= 2**63:
                distances = distances.astype(object)
            squares = (distances * distances).sum(axis=1).tolist()
            projected = (offsets - rest) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(squares, pa.decimal128(38, 0)), pa.array(list(projected), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    usable = _usable(vectors).where(F.size("embedding") == dims)
    return usable.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(project, shape)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    products = _products(whitened, "whitened", np.zeros(components), whole=False)
    return float(np.abs(_covariance(products) - np.eye(components)).max(initial=0))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """Every usable vector's leading components, a row for each, with how much of
    the variance the component explains and how well the whitening succeeded.

    See :func:`fit` and :func:`whiten` for what happens to odd vectors.
    """
    fitted = fit(vectors)
    rows = saved(whiten(vectors, fitted), "whitened")
    explained = fitted.explained.tolist() if fitted else []
    error = identity_error(rows, len(explained)) if explained else 0.0
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "place").alias("explained"), F.lit(error).alias("identity_error"),
    )
