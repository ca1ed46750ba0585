"""Whitening of embeddings: their strongest directions, with variance one in each.

The covariance matrix itself is never formed, since that would square the rounding errors.
Every task reduces its centred rows to the triangle of a QR factorisation, block by block,
and triangles are reduced in turn until one is left.  Its singular values and vectors
(:mod:`marquee.llm.bidiagonal`) give the variances and the directions.

Vectors are held as whole numbers of ``1 / STEPS``, moved by ``OFFSET``, so their sums are
exact and don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bidiagonal import bidiagonalise, squared_singular_values, twisted_vectors
from marquee.llm.tables import quoted, read_table, stored

COMPONENTS = 8
STEPS = 1024
OFFSET = 100_000
LARGEST = 2.0**40
"""Vectors with an entry beyond this have no fixed-point form and are left out."""

BLOCK_VALUES = 1 << 22
"""Numbers that a task holds at a time, and that the session's own machine receives at most
(one triangle at least)."""

LEAST_VARIANCE = 1e-12
"""Directions with less variance than this share of the largest are taken for constant."""

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def fixed_point(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists are vectors of ``dims`` finite numbers, and those as whole numbers."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
    at = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(at), dims)
    fine = (np.abs(values) <= LARGEST).all(axis=1)  # never true of NaN, which also stands for NULL
    return at[fine], np.floor(values[fine] * STEPS).astype(np.int64) + OFFSET


def blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """The vectors of a task, some at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(fixed_point(batch.column(0), dims)[1])
        if sum(map(len, held)) * dims >= BLOCK_VALUES:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def sums(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum in each dimension."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dims, np.int64)
        for rows in blocks(batches, dims):
            n += len(rows)
            total += rows.sum(axis=0)
        yield pa.record_batch([pa.array(range(-1, dims), pa.int32()), pa.array([n, *total], pa.int64())], ["dim", "total"])

    rows = vectors.mapInArrow(added, "dim int, total long").groupBy("dim").agg(F.sum("total")).collect()  # dims + 1 rows
    found = dict(map(tuple, rows))
    return found.get(-1, 0), np.array([found.get(k, 0) for k in range(dims)], np.int64)


def centred(rows: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """Distances from the mean: the whole parts are taken apart exactly first."""
    return (rows - total // n) - (total % n) / n


def triangle(vectors: DataFrame, dims: int, n: int, total: np.ndarray) -> np.ndarray:
    """The triangle R of a QR factorisation of all centred vectors."""

    def reduced(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dims))
        for part in parts:
            r = np.linalg.qr(np.vstack([r, part]), mode="r")
        if len(r):
            rows = pa.ListArray.from_arrays(np.arange(0, r.size + 1, dims, dtype=np.int32), r.ravel())
            yield pa.record_batch([rows], ["r"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centred(rows, n, total) for rows in blocks(batches, dims))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(b.column(0).flatten().to_numpy().reshape(-1, dims) for b in batches)

    triangles = stored(vectors.mapInArrow(first, "r array<double>"), "triangles")
    while (rows := triangles.count()) > max(dims, BLOCK_VALUES // dims):
        triangles = stored(triangles.repartition(-(-rows // (16 * dims))).mapInArrow(again, "r array<double>"), "triangles")
    found = np.array([r for (r,) in triangles.collect()]).reshape(-1, dims)
    r = np.linalg.qr(found, mode="r")
    return np.vstack([r, np.zeros((dims - len(r), dims))])


def directions(r: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The unit directions of largest variance as columns, their variances, and each one's
    share of all variance.  Constant directions are left out."""
    diagonal, above, right = bidiagonalise(r)
    squares = squared_singular_values(diagonal, above)
    squares = squares[: int((squares > LEAST_VARIANCE * squares[0]).sum())][:components]
    return right @ twisted_vectors(diagonal, above, squares), squares / n, squares / (r**2).sum()


def identity_error(rows: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of whitened vectors (rows of ``w``) less the
    identity.  Tasks centre their own rows; their means are put together afterwards."""
    cells = components * components

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = batch.column(0).flatten().to_numpy().reshape(-1, components)
            mean = w.mean(axis=0)
            spread = (w - mean).T @ (w - mean) + len(w) * np.outer(mean, mean)
            found = np.concatenate([spread.ravel(), len(w) * mean, [len(w)]])
            yield pa.record_batch([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["cell", "total"])

    found = rows.mapInArrow(moments, "cell int, total double").groupBy("cell").agg(F.sum("total")).collect()
    total = np.array([t for _, t in sorted(map(tuple, found))])
    mean = total[cells:-1] / total[-1]
    covariance = total[:cells].reshape(components, components) / total[-1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(components)).max())


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, the one with the largest variance first:
    ``whitened`` is the vector's place along it in standard deviations, ``explained`` the
    component's share of the variance, ``deviation`` the squared distance from the mean
    times ``n * n``, in squared steps (NULL beyond a long), ``identity_error`` how far the
    result is from variance one without correlation.

    NULL vectors and those with NULL, NaN or infinite entries are left out, as are vectors
    whose length isn't the commonest one (of several, the largest).  There are fewer
    components if the vectors vary in fewer directions, and no rows if they are all equal.
    Repeated rows count each, also with a NULL id.
    """
    given = vectors.select(quoted(id_col).cast("long").alias("vec_id"), quoted(vector_col).cast("array<double>").alias("v"))
    given = given.where("v IS NOT NULL AND size(v) > 0")
    lengths = given.where(F.forall("v", lambda x: F.abs(x) <= LARGEST)).groupBy(F.size("v").alias("dims")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    nothing = given.sparkSession.createDataFrame([], f"{RESULT}, identity_error double")
    if commonest is None:
        return nothing
    dims = commonest["dims"]
    n, total = sums(given.select("v"), dims)
    r = triangle(given.select("v"), dims, n, total)
    if not r.any():
        return nothing
    axes, variances, shares = directions(r, n, components)
    found = len(variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = fixed_point(batch.column(1), dims)
            off = rows.astype(object) * n - total.astype(object) if n * np.abs(rows).max(initial=0) > 2**62 else rows * n - total
            if np.abs(off).max(initial=0) > (2**63 // dims) ** 0.5 * 0.999:
                off = off.astype(object)
            far = [int(x) if x < 2**63 else None for x in (off * off).sum(axis=1)]
            w = centred(rows, n, total) @ axes / np.sqrt(variances)
            places = pa.ListArray.from_arrays(np.arange(0, w.size + 1, found, dtype=np.int32), w.ravel())
            yield pa.record_batch([batch.column(0).take(pa.array(at)), pa.array(far, pa.int64()), places], ["vec_id", "deviation", "w"])

    rows = stored(given.mapInArrow(projected, "vec_id long, deviation long, w array<double>"), "whitened")
    error = identity_error(rows.select("w"), found)
    each = rows.select("vec_id", F.posexplode("w").alias("k", "whitened"), "deviation")
    return each.select(
        "vec_id",
        (F.col("k") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit([float(s) for s in shares]), F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight strongest directions."""
    return whitened(read_table(spark, folder, "embeddings"))
