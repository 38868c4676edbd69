"""Principal components and whitened coordinates of vectors, from exact integer variances.

The covariance of two dimensions follows from variances alone:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So the cluster only adds up
squares, one per dimension and one per pair of dimensions, and all of them are
whole numbers: the covariance matrix has no rounding but that of its last division.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.llm.scratch import stored

#: Vectors handled at once.
BATCH_ROWS = 2048
#: Largest sum that a 64-bit whole number holds with room to spare.
_MOST = 2.0**62


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` learns from n distinct vectors: their sums, components and eigenvalues."""

    n: int
    sums: np.ndarray  # per dimension
    axes: np.ndarray  # one unit eigenvector per column, by falling eigenvalue
    values: np.ndarray  # eigenvalues of the kept components
    explained: np.ndarray  # their shares of the total variance


def _matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column as matrices, one per length, with their row numbers."""
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for own in np.split(rows, range(BATCH_ROWS, len(rows), BATCH_ROWS)):
            yield own, flat[offsets[own][:, None] + np.arange(length)]


def _checked(sums: np.ndarray, size: float) -> np.ndarray:
    if size >= _MOST:
        raise OverflowError("vector entries are too large for exact sums; scale the vectors down first")
    return sums


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of a task's vectors, by length."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _matrices(batch.column("x")):
            _checked(x, float(np.abs(x.astype(float)).max(initial=0)) * len(x) * 2.0**20)
            total = found.setdefault(x.shape[1], np.zeros(x.shape[1] + 1, np.int64))
            total += np.append(x.sum(axis=0), len(x))
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([t.tolist() for t in found.values()], pa.list_(pa.int64()))],
                                     ["part", "total"])


def _squares(center: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Squares of a task's centred vectors, summed for each dimension and each sum of two dimensions.

    Part i holds the square of dimension i, then those of i with each later dimension.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(len(center) - i, np.int64) for i in range(len(center))]
        size = 0.0
        for batch in batches:
            for _, x in _matrices(batch.column("x")):
                y = np.ascontiguousarray((x - center).T)
                size += (2.0 * np.abs(y.astype(float)).max(initial=0)) ** 2 * y.shape[1]
                _checked(y, size)
                for i, own in enumerate(y):
                    pairs = y[i:] + own
                    pairs[0] = own
                    total[i] += np.einsum("ij,ij->i", pairs, pairs)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(center)), pa.int32()), pa.array([t.tolist() for t in total], pa.list_(pa.int64()))],
                                         ["part", "total"])
    return run


def _added(found: pa.Table) -> pa.Table:
    """The element-wise sum of the arrays of one part, which has one row per task."""
    column = found.column("total").combine_chunks()
    total = column.flatten().to_numpy().reshape(len(column), -1)
    _checked(total, float(np.abs(total.astype(float)).sum(axis=0).max(initial=0)))
    return pa.table({"part": found.column("part")[:1], "total": pa.array([total.sum(axis=0).tolist()], pa.list_(pa.int64()))})


def _totals(rows: DataFrame, partial: Callable) -> dict[int, list[int]]:
    """The sums over all tasks, by part: as many numbers as the result has, however many rows there are."""
    schema = "part int, total array<long>"
    return {r["part"]: r["total"] for r in rows.mapInArrow(partial, schema).groupBy("part").applyInArrow(_added, schema).collect()}


def fit_whitening(x: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the components of a table of distinct whole-number vectors in column ``x``.

    If lengths differ, the one that most vectors have counts (the greatest of
    several).  Components without variance are left out.  An empty table gives None.
    """
    totals = _totals(x, _sums)
    if not totals:
        return None
    length = max(totals, key=lambda part: (totals[part][-1], part))
    *sums, n = totals[length]
    center = [(2 * s + n) // (2 * n) for s in sums]  # the whole number next to the mean
    squares = _totals(x.where(F.size("x") == length), _squares(np.array(center, np.int64)))
    rest = [s - n * c for s, c in zip(sums, center, strict=True)]
    # n * n times each variance, exactly.
    own = [n * squares[i][0] - rest[i] ** 2 for i in range(length)]
    covariance = np.empty((length, length))
    for i in range(length):
        covariance[i, i] = own[i] / n**2
        for j in range(i + 1, length):
            both = n * squares[i][j - i] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    total = sum(own) / n**2
    real = values > total * length * np.finfo(float).eps
    return Whitening(n, np.array(sums, np.int64), axes[:, real], values[real], values[real] / total if total else values[real])


def _project(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's squared distance from the mean, times n * n, and its whitened coordinates."""
    scaled = model.axes / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch.column("x")):
                centered = model.n * x - model.sums
                large = (centered.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array((centered**2).sum(axis=1), mask=large),
                     pa.array((centered / model.n @ scaled).tolist(), pa.list_(pa.float64()))],
                    ["id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """Coordinates of each vector on the main components of all distinct vectors, with variance one on each.

    Entries are first rounded down to whole multiples of 1 / ``scale``.  One row
    per vector and component, by number from 1: id, component, n (distinct
    rounded vectors), deviation (the squared distance from their mean, times
    n * n, exact; null if a long can't hold it), whitened, explained (the
    component's share of the variance) and identity_error (how far the
    covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null or empty, or have a null or non-finite entry, are
    left out, and so are those of another length than most.  Repeated rows
    each have their own result but count once.  Fewer components than asked
    for are returned if the others have no variance: one vector alone, or an
    empty table, gives no rows.  Other columns are ignored.
    """
    finite = F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
            .where((F.size("v") > 0) & finite)
            .select("id", F.transform("v", lambda c: F.floor(c * scale).cast("long")).alias("x")))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    id_type = rows.schema["id"].dataType.simpleString()
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], f"`{id_column}` {id_type}, component int, n long, deviation long, "
                                                        "whitened double, explained double, identity_error double")
    same_length = F.size("x") == len(model.sums)
    schema = f"id {id_type}, deviation long, whitened array<double>"
    fitted = distinct.where(same_length).select(F.lit(None).cast(id_type).alias("id"), "x").mapInArrow(_project(model), schema)
    pairs = [(i, j) for i in range(len(model.values)) for j in range(i + 1)]
    errors = fitted.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j) for i, j in pairs]).first()
    shares = F.array(*[F.lit(float(share)) for share in model.explained])
    return (rows.where(same_length).mapInArrow(_project(model), schema)
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(float(np.abs(errors).max())).alias("identity_error")))
