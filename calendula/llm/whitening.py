"""Whitening of embeddings: principal components with unit variance.

The covariance is added up in Spark, centred before multiplying.  Its size depends on the length of
the vectors alone, so the eigenvalue problem is solved once on the driver: Householder reflections
make the matrix tridiagonal, counts of sign changes (Sturm) enclose each leading eigenvalue by
bisection, and inverse iteration finds its vector, kept orthogonal to those of close eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.nearest import integer_vectors
from calendula.llm.storage import stored

COMPONENTS = 4
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q of a symmetric matrix Q T Q', by Householder reflections."""
    a, q = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """How many eigenvalues lie below ``x``: the negative pivots of T - x."""
    count, pivot = 0, 1.0
    least = _EPS * (np.abs(off).max(initial=0.0) + abs(x)) + np.finfo(np.float64).tiny
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = d - x - e * e / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> list[float]:
    """The ``count`` greatest eigenvalues, falling, each bisected down to neighbouring doubles."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    least, most = float((diagonal - reach).min()), float((diagonal + reach).max())
    most += 2 * _EPS * abs(most) + np.finfo(np.float64).tiny
    found = []
    for k in range(1, count + 1):
        low, high = least, most
        while low < (middle := low + (high - low) / 2) < high:
            if below(diagonal, off, middle) <= len(diagonal) - k:
                low = middle
            else:
                high = middle
        found.append(low)
    return found


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: list[float]) -> np.ndarray:
    """One unit vector per eigenvalue, by inverse iteration.

    Vectors of eigenvalues closer than a thousandth of the matrix's size are made orthogonal to one
    another after each step, so equal eigenvalues get different vectors.
    """
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = max(np.abs(t).sum(1).max(), np.finfo(np.float64).tiny)
    start, found, cluster = np.random.default_rng(0), [], 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            cluster = k
        shifted = t - (value - (k - cluster + 1) * 4 * _EPS * size) * np.eye(len(t))
        vector = start.normal(size=len(t))
        for _ in range(6):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in found[cluster:]:
                    vector -= (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found).reshape(len(values), len(t))


def _sum_by_place(df: DataFrame, per_task, width: int) -> np.ndarray:
    """Sum over the tasks of the array that ``per_task`` makes of their vectors.

    Spark adds up the rows of the arrays, so the driver gets one array, however many tasks there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + per_task(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "part": pa.array(total.tolist(), pa.list_(pa.float64()))})

    parts = df.mapInArrow(run, "row int, part array<double>").select("row", F.posexplode("part").alias("at", "value"))
    sums = parts.groupBy("row", "at").agg(F.sum("value").alias("value")).collect()
    found = np.zeros((max((r.row for r in sums), default=-1) + 1, max((r.at for r in sums), default=-1) + 1))
    for r in sums:
        found[r.row, r.at] = r.value
    return found


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of the vectors in the first column, centred before multiplying."""
    return _sum_by_place(vectors, lambda x: (x - mean).T @ (x - mean), len(mean)) / n


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors: how many, their exact sums, components and fit."""

    n: int
    sums: list[int]
    values: list[float]
    vectors: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors.T / np.sqrt(self.values)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct integer vectors in column ``vector``; None without vectors.

    Vectors must have one length.  A component without variance, such as any when all vectors are
    equal, can't be scaled to unit variance and is left out.
    """
    distinct = stored(vectors.select("vector").distinct(), "whitening-vectors")
    totals = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()
    if not totals:
        return None
    n, sums = totals[0].n, [int(r.total) for r in totals]
    mean = np.array([s / n for s in sums])
    matrix = covariance(distinct, mean, n)
    matrix = (matrix + matrix.T) / 2
    diagonal, off, q = tridiagonal(matrix)
    trace = float(np.trace(matrix))
    values = [v for v in leading_eigenvalues(diagonal, off, min(components, len(sums))) if v > len(sums) * _EPS * trace]
    model = Whitening(n, sums, values, eigenvectors(diagonal, off, values) @ q.T, trace, 0.0)
    if not values:
        return model

    def white(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), len(sums))
            yield pa.RecordBatch.from_pydict({"white": pa.array(model.project(x).tolist(), pa.list_(pa.float64()))})

    projected = distinct.mapInArrow(white, "white array<double>")
    middle = _sum_by_place(projected, lambda w: w.sum(0)[None], len(values))[0] / n
    error = np.abs(covariance(projected, middle, n) - np.eye(len(values))).max()
    return Whitening(n, sums, values, model.vectors, trace, float(error))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each integer vector (vec_id, vector) on the leading components of the distinct ones.

    Returns one row per vector and component: vec_id, component (from 1, by falling variance), n (the
    number of distinct vectors), deviation (the exact squared distance of n times the vector from
    their sum), whitened, explained (the component's share of all variance) and identity_error (how
    far the covariance of the whitened vectors is from the identity).  Repeated rows are all kept and
    weigh once in the fit.  Vectors of another length than most have no place in the covariance and
    are left out.  Without vectors, or if all are equal, there are no rows.
    """
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    width = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    even = vectors.where(F.size("vector") == (width.width if width else -1)).select("vec_id", "vector")
    model = fit(even, components)
    if model is None or not model.values:
        model = Whitening(1, [], [], np.zeros((0, 0)), 1.0, 0.0)
        even = even.limit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(model.sums))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "white": pa.array(model.project(x).tolist(), pa.list_(pa.float64())), "vector": batch.column(1)})

    white = even.mapInArrow(run, "vec_id long, white array<double>, vector array<long>")
    whole = lambda x: x.cast("decimal(38,0)")
    far = F.aggregate(F.zip_with("vector", F.lit([str(s) for s in model.sums] or [""]).cast("array<decimal(38,0)>"), lambda x, s: whole(x * F.lit(model.n).cast("decimal(19,0)")) - s),
                      F.lit(0).cast("decimal(38,0)"), lambda total, d: whole(total + whole(d * d)))
    shares = F.lit([v / model.trace for v in model.values] or [0.0])
    return (white.select("vec_id", far.alias("deviation"), F.posexplode("white").alias("at", "whitened"))
                 .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, as integers of 1/256, on their four leading components."""
    rows = whitened(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
