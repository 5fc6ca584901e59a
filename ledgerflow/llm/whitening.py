"""Whitened embeddings by Chebyshev-filtered subspace iteration.

The principal components of all vectors are found without building their covariance V.
One pass over the vectors multiplies V with a few dozen columns at once: every task adds
up its share of X'(XQ) over its centred rows, and only these sums leave it.  A Chebyshev
polynomial of V, made by a three-term recurrence of such passes, damps the part of the
spectrum that is not wanted.  QR makes the columns orthogonal again, and Rayleigh-Ritz
turns them to the components.  This repeats until the residual of every wanted component
certifies it to double precision.

The filter damps from the lowest eigenvalue up to that of the last column, so a spectrum
that is nearly flat takes no more passes than a steep one.  A Lanczos recurrence that
shares the first passes, as one more column, gives the lower end.

Vectors are taken as integers, ``floor(scale * component) + shift``, so sums and deviations
are exact whatever the order in which rows are read.

Defined results: vectors that are NULL or empty, hold NULL or non-finite components, or
are not of the commonest length are left out.  Rows that repeat a ``vec_id`` count and
return as often as they occur.  Scaled components are held to 2^30 either way.  Directions
without variance have no component, so equal vectors return no rows.  A squared deviation
beyond the range of a long is exact in the operator and NULL in the long of the query.
New columns replace those of their name.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerflow.llm.common import finite_rows, read_table, summed_over_tasks, vector_length, without_fields

COMPONENTS = 32
# Columns beyond the wanted ones: the more, the fewer passes.
EXTRA_COLUMNS = 16
SCALE, SHIFT = 64, 1_000_000
LIMIT = 2.0**30
RESIDUAL = 1e-13
# How much more a filter may grow the first column than the last, so that QR keeps both, and its largest degree.
GROWTH, DEGREE = 1e9, 12
LANCZOS_STEPS = 12
ROUNDS = 200
OUTPUT = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def integer_rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows count, and their vectors as integers."""
    at, rows = finite_rows(column, length)
    return at, np.clip(np.floor(SCALE * rows), -LIMIT, LIMIT).astype(np.int64) + SHIFT


class Covariance:
    """The covariance of all vectors, as something that columns are multiplied with."""

    def __init__(self, vectors: DataFrame):
        self.vectors, self.length = vectors.select("embedding"), vector_length(vectors)
        length = self.length

        def totals(batches):
            out = np.zeros(length + 1, np.int64)
            for batch in batches:
                _, x = integer_rows(batch.column(0), length)
                out[0] += len(x)
                out[1:] += x.sum(axis=0)
            return out

        sums = summed_over_tasks(self.vectors, totals, length + 1, "long")
        self.rows, self.sums = int(sums[0]), sums[1:]
        self.trace = float(self._sum(lambda x: (x * x).sum(axis=0), length).sum())

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.rows - self.sums) / self.rows

    def _sum(self, part, size: int) -> np.ndarray:
        """The mean over all rows of what ``part`` adds up over the centred rows of a batch."""
        rows, sums, length = self.rows, self.sums, self.length

        def compute(batches):
            out = np.zeros(size)
            for batch in batches:
                _, x = integer_rows(batch.column(0), length)
                out += part((x * rows - sums) / rows).ravel()
            return out

        return summed_over_tasks(self.vectors, compute, size, "double") / max(1, rows)

    def times(self, columns: np.ndarray) -> np.ndarray:
        """One pass over the vectors."""
        return self._sum(lambda x: x.T @ (x @ columns), columns.size).reshape(columns.shape)


class LowestEigenvalue:
    """A Lanczos recurrence, fed one product per pass, and the lower end of the spectrum that it shows."""

    def __init__(self, start: np.ndarray):
        self.basis, self.diagonal, self.beside = [start / np.linalg.norm(start)], [], []

    @property
    def column(self) -> np.ndarray:
        return self.basis[-1][:, None]

    def add(self, product: np.ndarray) -> None:
        if len(self.diagonal) == LANCZOS_STEPS or (self.beside and self.beside[-1] == 0):
            return
        self.diagonal.append(self.basis[-1] @ product)
        for vector in self.basis * 2:
            product = product - vector * (vector @ product)
        size = np.linalg.norm(product)
        size = size if size > 1e-10 * abs(self.diagonal[0]) else 0.0
        self.beside.append(size)
        self.basis.append(product / size if size else product)

    def bound(self) -> float:
        if not self.diagonal:
            return 0.0
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(self.beside[:-1], 1) + np.diag(self.beside[:-1], -1))
        return max(0.0, values[0] - abs(self.beside[-1] * vectors[-1, 0]))


def principal_components(times, length: int, count: int = COMPONENTS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, of the
    symmetric matrix that ``times`` multiplies columns with.  Eigenvalues that are zero
    beside the largest are left out."""
    rng = np.random.default_rng(seed)
    q = np.linalg.qr(rng.normal(size=(length, min(length, count + EXTRA_COLUMNS))))[0]
    lowest = LowestEigenvalue(rng.normal(size=length))

    def product(columns):
        both = times(np.hstack([columns, lowest.column]))
        lowest.add(both[:, -1])
        return both[:, :-1]

    vq = product(q)
    for _ in range(ROUNDS):
        ritz = q.T @ vq
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq - q * values, axis=0)[:count].max()
        if residual <= RESIDUAL * values[0]:
            wanted = np.flatnonzero(values[:count] > 1e-12 * values[0])
            return values[wanted], q[:, wanted]
        # Damp from ``low`` to the last column's value.
        low = min(lowest.bound(), values[-1])
        # Where all columns have one value, what lies a little below it must still be damped.
        high = min(values[-1], low + 0.9 * (values[:count][-1] - low))
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-7 * values[0])
        grown = [np.arccosh(max(1.0, (v - centre) / half)) for v in (values[0], values[-1])]
        degree = int(np.clip(np.log(GROWTH) / max(1e-9, grown[0] - grown[1]), 2, DEGREE))
        first = scale = half / (values[0] - centre)
        before, q = q, (vq - centre * q) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, q = q, (product(q) - centre * q) * (2 * following / half) - before * (scale * following)
            scale = following
        q = np.linalg.qr(q)[0]
        vq = product(q)
    raise ArithmeticError(f"components still have a residual of {residual / values[0]:.1e} after {ROUNDS} rounds")


def _squared_length(v: np.ndarray) -> list[Decimal]:
    """Exact sums of squares of integer rows."""
    if float(np.abs(v).max(initial=0)) ** 2 * v.shape[1] >= 2.0**62:
        v = v.astype(object)
    return [Decimal(int(s)) for s in (v * v).sum(axis=1)]


def whitened_vectors(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """``vectors`` without ``embedding``, a row per component: ``component`` from 1, ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the squared distance from the mean, times the square of ``n``, the
    number of vectors.  ``explained`` is the component's share of all variance.
    ``identity_error`` tells how far the covariance of all whitened values is from the identity.
    """
    covariance = Covariance(vectors)
    others = without_fields(vectors, "embedding", "values", "at", *OUTPUT)
    if covariance.trace > 0:
        values, components = principal_components(covariance.times, covariance.length, count)
    else:
        values, components = np.zeros(0), np.zeros((covariance.length, 0))
    weights = components / np.sqrt(values)
    error = float(np.abs(weights.T @ covariance.times(weights) - np.eye(len(values))).max()) if len(values) else 0.0
    length, rows, sums = covariance.length, covariance.rows, covariance.sums

    def project(batches):
        for batch in batches:
            at, x = integer_rows(batch.column("embedding"), length)
            away = x * rows - sums
            whitened = (away / max(1, rows)) @ weights
            offsets = np.arange(len(at) + 1, dtype=np.int32) * len(values)
            kept = batch.select([f.name for f in others]).take(pa.array(at)) if others else None
            yield pa.RecordBatch.from_arrays(
                [*(kept.columns if kept else []), pa.array(_squared_length(away), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))],
                names=[*(f.name for f in others), "deviation", "values"])

    added = [StructField("deviation", DecimalType(38, 0)), *StructType.fromDDL("values array<double>").fields]
    explained = F.array(*[F.lit(float(v / covariance.trace)) for v in values]).cast("array<double>")
    named = [F.col(f"`{f.name}`") for f in others]
    return (vectors.mapInArrow(project, StructType([*others, *added]))
            .select(*named, "deviation", F.posexplode("values").alias("at", "whitened"))
            .select(*named, (F.col("at") + 1).alias("component"), F.lit(rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the 32 principal components of all, with unit variance on each."""
    whitened = whitened_vectors(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
