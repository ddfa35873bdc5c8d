"""Whitening of embeddings from exact variances.

Covariances are never computed as products of two columns. The table gives the
summed squares of every centred dimension, and of every sum of two dimensions,
as whole numbers; as var(a + b) = var(a) + var(b) + 2 cov(a, b), their differences are
the covariances, without rounding however many rows there are. The driver gets
one number for each pair of dimensions and takes the eigenvectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.staging import staged
from marquee.tables import read_table
from marquee.workspace import ship_package

#: Steps per unit to which entries are rounded down, and what is added to each.
SCALE, SHIFT = 1024, 100_000
#: Whole entries must stay below this, so that the square of a sum of two fits 64 bits.
LARGEST = 1 << 30
#: Rows that a task works on at once.
ROWS = 4096


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vec`` of the rows whose vector has entries, all of them finite."""
    vec = F.col(vec_col).cast("array<double>")
    finite = F.forall(vec, lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)))
    return table.where(finite & (F.size(vec) > 0)).select(F.col(id_col).alias("vec_id"), vec.alias("vec"))


def whole_entries(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the rows, each with its whole-number entries: a row per dimension."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            entries = part.column("vec").flatten().to_numpy()
            if (np.diff(part.column("vec").offsets.to_numpy()) != dimensions).any():
                raise ValueError(f"vectors must all have the same length; the first has {dimensions} entries")
            whole = np.floor(entries * SCALE) + SHIFT
            if np.abs(whole).max(initial=0) >= LARGEST:
                raise ValueError(f"vector entries must stay below {LARGEST // SCALE} in size")
            yield part, np.ascontiguousarray(whole.astype(np.int64).reshape(-1, dimensions).T)


def exact_sum(rows: np.ndarray) -> np.ndarray:
    """The sum of each row of non-negative 64-bit numbers, as Python integers."""
    low, high = (rows & 0xFFFFFFFF).sum(axis=1), (rows >> 32).sum(axis=1)
    return (high.astype(object) << 32) + low.astype(object)


def _totals(vectors: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """``measure`` of all rows, summed over tasks: one number for each of its entries."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(measure(whole) for _, whole in whole_entries(batches, dimensions))
        if not isinstance(sums, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)),
                                              pa.array(sums.tolist(), pa.decimal128(38, 0))], names=["entry", "total"])

    sums = vectors.mapInArrow(total, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in sums.orderBy("entry").collect()]


@dataclass(frozen=True)
class Whitening:
    """How to whiten: rows fitted, entry sums, eigenvalues from the largest down, and a unit eigenvector for each."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Eigenvectors of the covariance of all ``vectors``, or None if there are none.

    Directions in which the vectors do not differ are left out. The cost of a
    row grows with the square of its length.
    """
    ship_package(vectors.sparkSession)
    first = vectors.select(F.size("vec")).first()
    if first is None:
        return None
    d = first[0]
    n, *sums = _totals(vectors, d, lambda x: np.append(x.shape[1], x.sum(axis=1)).astype(object))
    # Whole centres, so that squares stay whole; what is left of the means is taken off below.
    centre = np.array([s // n for s in sums])[:, None]
    rest = [s % n for s in sums]

    def squares(whole: np.ndarray) -> np.ndarray:
        y = whole - centre
        return np.concatenate([exact_sum(np.square(y))] + [exact_sum(np.square(y[i + 1:] + y[i])) for i in range(d - 1)])

    found = iter(_totals(vectors, d, squares))
    # n * n times the variances, exactly.
    own = [n * next(found) - r * r for r in rest]
    covariance = np.diag([v / (n * n) for v in own])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * next(found) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n * n)
    values, columns = np.linalg.eigh(covariance)
    keep = np.flatnonzero(values > values[-1] * d * np.finfo(float).eps)[::-1]
    return Whitening(n, sums, values[keep], columns[:, keep], sum(own) / (n * n))


def whitened(vectors: DataFrame, fit: Whitening, components: int) -> DataFrame:
    """vec_id, ``whitened`` (one entry per component) and ``deviation``: the exact squared distance from the mean, times n * n."""
    n, d, chosen = fit.rows, len(fit.sums), slice(0, components)
    centre, rest = np.array([s // n for s in fit.sums])[:, None], np.array([s % n for s in fit.sums])
    onto = fit.vectors[:, chosen] / np.sqrt(fit.values[chosen])
    off = (rest / n)[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole in whole_entries(batches, d):
            y = whole - centre
            # The sum over (n * y - rest) squared, in parts that fit.
            mixed = (y.astype(object) * rest[:, None].astype(object)).sum(axis=0) if n > 1 << 24 else (y * rest[:, None]).sum(axis=0).astype(object)
            far = n * n * exact_sum(np.square(y).T) - 2 * n * mixed + sum(int(r) ** 2 for r in rest)
            found = (y - off).T @ onto
            offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(far.tolist(), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.reshape(-1)))], names=["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(project, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(rows: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity."""
    apart = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
             for i in range(components) for j in range(i, components)]
    return rows.agg(F.array_max(F.array(*apart))).first()[0]


SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double, "
          "exact_deviation decimal(38,0)")


def whiten(table: DataFrame, components: int = 8, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Every usable vector on the ``components`` strongest axes, each with variance 1: a row per vector and axis.

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out and not fitted. ``explained`` is the axis's share of all variance,
    ``identity_error`` how far the result is from white. ``deviation`` is null
    where it exceeds 64 bits; ``exact_deviation`` always holds it. Repeated rows all
    count. An empty table, or one whose vectors are all equal, gives no rows.
    Other columns are ignored.
    """
    vectors = usable_vectors(table, id_col, vec_col)
    fit = fit_whitening(vectors)
    if fit is None or not len(fit.values):
        return table.sparkSession.createDataFrame([], SCHEMA)
    components = min(components, len(fit.values))
    rows = staged(whitened(vectors, fit, components), "whitened")
    explained = F.array(*[F.lit(float(v) / fit.trace) for v in fit.values[:components]])
    error = identity_error(rows, components)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("value").alias("whitened"), explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("exact_deviation"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of ``embeddings`` on their eight strongest axes."""
    return whiten(read_table(spark, folder, "embeddings"))
