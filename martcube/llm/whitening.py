"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are orthogonalised in a few passes.  Each pass sums the Gram
matrix of the rows as they stand, takes its Cholesky factor R on the driver and
lets the next pass work on the rows times the inverse of R, by a triangular
solve.  The first factor is taken of a slightly shifted matrix, so that nearly
dependent dimensions don't stop it; the later passes remove what the shift left
over.  The product of all factors then has the singular values and right
singular vectors of the centred rows, so its decomposition gives the principal
components, to the accuracy of the rows rather than of their squares.

Only matrices of dimension x dimension reach the driver; rows are read anew in
each pass and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSES = 3
#: Directions with a smaller share of the largest variance count as constant.
LEAST_VARIANCE = 1e-13
_ROUNDING = np.finfo(np.float64).eps
#: Rows that one matrix product sums at a time.
_ROWS = 4096


@dataclass
class Whitening:
    """Principal components of ``rows`` vectors, by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector a row
    variance: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.rows, self.sums) @ (self.components.T / np.sqrt(self.variance))


def _centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; of integers without any rounding before the division, while the products fit."""
    if vectors.dtype == np.int64 and np.abs(vectors).max(initial=0) < 2**62 // max(rows, 1):
        return (vectors * rows - sums) / rows
    return vectors - sums / rows


def usable(vector: str, width: int | None = None) -> Column:
    """Whether a vector is there, of the given width, and without null, infinite or NaN entries."""
    entry = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    found = F.col(vector).isNotNull() & F.coalesce(F.forall(vector, entry), F.lit(False))
    return found & (F.size(vector) == width) if width is not None else found & (F.size(vector) > 0)


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.column(column).slice(at, _ROWS)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows and their sum in each dimension; exact for integers."""
    kind = vectors.schema[0].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, None
        for x in _matrices(batches, 0):
            rows, total = rows + len(x), x.sum(axis=0) if total is None else total + x.sum(axis=0)
        if rows:
            dims = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([dims, pa.array(total), pa.array([rows] * len(total))], ["dim", "total", "rows"])

    found = vectors.mapInArrow(run, f"dim int, total {kind}, rows long").groupBy("dim").agg(F.sum("total"), F.sum("rows"))
    table = sorted(tuple(r) for r in found.collect())  # one row for each dimension
    return (table[0][2] if table else 0), np.array([r[1] for r in table], np.int64 if kind == "bigint" else np.float64)


def _gram(vectors: DataFrame, width: int, rows: int, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of the rows as ``turn`` changes them (they are centred already)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for x in _matrices(batches, 0):
            y = turn(x)
            total += y.T @ y
        if total.any():
            cell = pa.array(np.arange(width * width))
            yield pa.RecordBatch.from_arrays([cell, pa.array(total.ravel())], ["cell", "total"])

    out = np.zeros(width * width)
    for cell, total in vectors.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        out[cell] = total
    return out.reshape(width, width) / rows


def _numbers(df: DataFrame, vector: str) -> DataFrame:
    """The vector column alone, as longs if it holds integers and as doubles if not."""
    whole = isinstance(df.schema[vector].dataType.elementType, T.IntegralType)
    return df.select(F.col(vector).cast("array<long>" if whole else "array<double>").alias("vector"))


def fit(df: DataFrame, vector: str = "embedding", most: int | None = None) -> Whitening:
    """Principal components of all usable vectors, at most ``most``.

    Vectors of another width than most of them have take no part (of widths
    equally frequent, the larger counts).  Directions without variance give no
    component, so equal rows, a single row or none give none at all.
    """
    widths = df.where(usable(vector)).groupBy(F.size(vector).alias("width")).count()
    width = widths.agg(F.max_by("width", F.struct("count", "width"))).first()[0]
    if width is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    vectors = _numbers(df.where(usable(vector, width)), vector)
    rows, sums = _sums(vectors)
    factor = np.eye(width)
    for step in range(PASSES):
        solved = factor  # bound to this pass
        covariance = _gram(vectors, width, rows, lambda x, r=solved: np.linalg.solve(r.T, _centred(x, rows, sums).T).T)
        spread = np.linalg.eigvalsh(covariance)
        if spread[-1] <= 0:  # all rows are equal
            return Whitening(rows, sums, np.zeros((0, width)), np.zeros(0), np.zeros(0))
        small = 10 * width * _ROUNDING * spread[-1]
        shift = 11 * (_ROWS + width + 1) * width * _ROUNDING * spread[-1] if step == 0 else small * (spread[0] < small)
        factor = np.linalg.cholesky(covariance + shift * np.eye(width)).T @ factor
    _, singular, right = np.linalg.svd(factor)
    variance = singular**2
    kept = np.flatnonzero(variance > LEAST_VARIANCE * variance[0])[:most]
    return Whitening(rows, sums, right[kept], variance[kept], variance[kept] / variance.sum())


def with_whitened(df: DataFrame, model: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """``df`` with each vector's whitened components; null for vectors that are not usable."""
    df = df.drop(name)
    whole = isinstance(df.schema[vector].dataType.elementType, T.IntegralType)
    numbers = F.when(usable(vector, len(model.sums)), F.col(vector).cast("array<long>" if whole else "array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            there = column.is_valid().to_numpy(zero_copy_only=False)
            x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, max(len(model.sums), 1))
            values = model.apply(x).ravel() if len(x) else np.zeros(0)
            ends = np.concatenate([[0], np.cumsum(there)]) * len(model.variance)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=pa.array(~there))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], name])

    return df.withColumn(name, numbers).mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def identity_error(df: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """The largest absolute entry of the whitened vectors' covariance less the identity, measured over all rows."""
    size = len(model.variance)
    if not size:
        return 0.0
    covariance = _gram(_numbers(df.where(usable(vector, len(model.sums))), vector), size, model.rows, model.apply)
    return float(np.abs(covariance - np.eye(size)).max())


def describe_whitening(df: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = 32) -> DataFrame:
    """One row for each usable integer vector and component, with figures that let the result be checked.

    ``deviation`` is the vector's squared distance from the mean times the
    squared number of rows, exactly (null if it does not fit into a long);
    ``explained`` is the component's share of the variance.
    """
    model = fit(df, vector, most)
    error = identity_error(df, model, vector)
    rows = F.lit(model.rows).cast("decimal(19,0)")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums]) if model.rows else F.array().cast("array<long>")
    apart = F.zip_with(vector, sums, lambda x, s: (x * rows - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if len(model.explained) else F.array().cast("array<double>")
    whitened = with_whitened(df.select(id, vector), model, vector).where("whitened IS NOT NULL")
    once = whitened.select(id, deviation.try_cast("long").alias("deviation"), "whitened")
    return once.select(id, "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        id,
        (F.col("_at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("_at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
