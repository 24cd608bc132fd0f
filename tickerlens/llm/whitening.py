"""Whitening of embeddings by their principal components.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors it has
read, and takes in every vector as a centred rank-one update: the new eigenvalues are
the roots of a secular equation, after parts that can't change have been set aside
(deflation). The tasks' spectra are joined by rank-one updates as well, a few at a
time. A Rayleigh-Ritz step over all vectors then refines the result to double precision.

Entries are counted in whole steps of 1/1024, so that sums are exact in any order.
Vectors that are NULL, hold NULL, NaN or infinite entries, or entries of 2^40 or more in
size are left out, and so are those of another length than most (the greatest such
length). Components without variance can't be whitened and are not returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import cut_lineage

STEPS = 1024
LARGEST = 2.0**40
COMPONENTS = 8
FAN_IN = 32  # tasks' results joined by one task
HALVINGS = 28  # of the range of a root; the last step over all vectors makes up for what is missing
EPSILON = np.finfo(np.float64).eps

SPECTRUM = "n long, sums array<long>, eigenvalues array<double>, vectors array<double>"
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


class Spectrum(NamedTuple):
    """How many vectors were read, their exact sums, and the eigenpairs of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(weights / (poles - x)) = 0, one above each of the ascending poles.

    Each is returned as the place of the nearest pole and the distance from
    it, as the difference of close numbers would lose digits.
    """
    k = len(poles)
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    upper = 1 + (1 / (poles[None, :] - middle[:, None])) @ weights < 0
    upper[-1] = False
    origin = np.arange(k) + upper
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    apart = poles[None, :] - poles[origin][:, None]
    for _ in range(HALVINGS):
        distance = (low + high) / 2
        below = 1 + (1 / (apart - distance[:, None])) @ weights < 0
        low, high = np.where(below, distance, low), np.where(below, high, distance)
    return origin, (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs, ascending, of the matrix with the given ones plus the outer square of ``added``."""
    z = added @ vectors
    total = float(z @ z)
    if total == 0:
        return values, vectors
    tiny = 8 * EPSILON * max(float(values[-1]), total)
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= tiny):
        # Of two equal eigenvalues, a rotation leaves only the second to change.
        size = float(np.hypot(z[i], z[i + 1]))
        if size:
            cos, sin = z[i + 1] / size, z[i] / size
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            z[i], z[i + 1] = 0.0, size
    moving = np.flatnonzero(np.abs(z) * np.sqrt(total) > tiny)
    poles = values[moving]
    origin, distance = secular_roots(poles, z[moving] ** 2)
    # From pole j to root i; weights that fit the roots exactly keep the vectors orthogonal.
    reach = (poles[origin][:, None] - poles[None, :]) + distance[:, None]
    apart = poles[:, None] - poles[None, :]
    np.fill_diagonal(apart, 1.0)
    ratios = reach / np.where(np.eye(len(moving), dtype=bool), 1.0, apart.T)
    fitted = np.sqrt(np.abs(np.prod(ratios, axis=0))) * np.sign(z[moving])
    turned = fitted[:, None] / reach.T
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[moving] = poles[origin] + distance
    vectors[:, moving] = vectors[:, moving] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def empty_spectrum(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))


def with_vector(known: Spectrum, vector: np.ndarray) -> Spectrum:
    """The spectrum after one more vector."""
    values, vectors = known.values, known.vectors
    if known.n:
        apart = (known.n * vector - known.sums) / known.n
        values, vectors = rank_one_update(values, vectors, apart * np.sqrt(known.n / (known.n + 1)))
    return Spectrum(known.n + 1, known.sums + vector, values, vectors)


def joined(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the vectors of both."""
    if not a.n or not b.n:
        return a if a.n else b
    values, vectors = a.values, a.vectors
    for value, direction in zip(b.values, b.vectors.T, strict=True):
        values, vectors = rank_one_update(values, vectors, direction * np.sqrt(max(value, 0.0)))
    apart = (b.sums / b.n - a.sums / a.n) * np.sqrt(a.n / (a.n + b.n) * b.n)
    values, vectors = rank_one_update(values, vectors, apart)
    return Spectrum(a.n + b.n, a.sums + b.sums, values, vectors)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def in_steps(rows: DataFrame, merge: Callable, schema: str) -> DataFrame:
    """Merge rows, FAN_IN tasks' at a time, until one is left; each step is stored."""
    rows = cut_lineage(rows)
    while (parts := rows.rdd.getNumPartitions()) > 1:
        rows = cut_lineage(rows.coalesce(-(-parts // FAN_IN)).mapInArrow(merge, schema))
    return cut_lineage(rows.mapInArrow(merge, schema))


def scatter_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of a table with one column, steps, of ``size`` whole numbers each."""

    def packed(found: Spectrum) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "n": pa.array([found.n], pa.int64()),
                "sums": pa.array([found.sums], pa.list_(pa.int64())),
                "eigenvalues": pa.array([found.values], pa.list_(pa.float64())),
                "vectors": pa.array([found.vectors.ravel()], pa.list_(pa.float64())),
            }
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = empty_spectrum(size)
        for batch in batches:
            for vector in _matrix(batch.column(0), size):
                found = with_vector(found, vector)
        yield packed(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = empty_spectrum(size)
        for batch in batches:
            columns = [_matrix(column, size) for column in batch.columns[1:3]]
            for i, n in enumerate(batch.column(0).to_pylist()):
                basis = np.array(batch.column(3)[i].as_py()).reshape(size, size)
                found = joined(found, Spectrum(n, columns[0][i], columns[1][i], basis))
        yield packed(found)

    n, sums, values, basis = in_steps(vectors.mapInArrow(read, SPECTRUM), merge, SPECTRUM).first()
    return Spectrum(n, np.array(sums, np.int64), np.array(values), np.array(basis).reshape(size, size))


def projected_covariance(vectors: DataFrame, found: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors, centred and then projected on the columns of ``basis``."""
    size, wide = basis.shape
    n, sums = found.n, found.sums
    schema = "products array<double>"

    def total(products: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([products.ravel()], pa.list_(pa.float64()))], ["products"])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((wide, wide))
        for batch in batches:
            along = ((n * _matrix(batch.column(0), size) - sums) / n) @ basis
            products += along.T @ along / n
        yield total(products)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(sum((_matrix(batch.column(0), wide * wide).sum(axis=0) for batch in batches), np.zeros(wide * wide)))

    products = in_steps(vectors.mapInArrow(project, schema), merge, schema).first()[0]
    return np.array(products).reshape(wide, wide)


def whole_steps(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """The usable vectors as (id, steps), entries in whole steps, and their length."""
    steps = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * STEPS))
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    rows = vectors.where(usable & (F.size(vector_column) > 0)).select(F.col(id_column).alias("id"), steps.alias("steps"))
    lengths = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    return rows.where(F.size("steps") == size), size


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """The whitened coordinates of each usable vector, a row for each of the first ``components``.

    Columns: the id, component (from 1, by falling variance), n (usable
    vectors), deviation (the exact sum of (n * entry - sum)^2 over the
    entries, in steps; NULL if it doesn't fit a long), whitened, explained
    (the component's share of the variance) and identity_error (the greatest
    difference of the whitened vectors' covariance from the identity, the
    same in every row). Repeated rows count as often as they occur.
    """
    schema = f"{vectors.select(F.col(id_column).alias('id')).schema.simpleString()[7:-1].replace('id:', 'id ', 1)}, {RESULT}"
    rows, size = whole_steps(vectors, id_column, vector_column)
    if not size:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    steps = rows.select("steps")
    found = scatter_spectrum(steps, size)
    n, sums = found.n, found.sums
    values, turned = np.linalg.eigh(projected_covariance(steps, found, found.vectors))
    largest = np.argsort(-values)[:components]
    largest = largest[values[largest] > size * EPSILON * values.max()]
    explained = values[largest] / values.sum()
    axes = found.vectors @ turned[:, largest] / np.sqrt(values[largest])
    error = 0.0
    if len(largest):
        error = float(np.abs(projected_covariance(steps, found, axes) - np.eye(len(largest))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(largest)
        for batch in batches:
            apart = n * _matrix(batch.column(1), size) - sums
            # Exact as long as the sum of squares fits; otherwise there is no deviation to state.
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - size * EPSILON)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            row = pa.array(np.repeat(np.arange(batch.num_rows), count))
            made = {
                "id": batch.column(0).take(row),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(row), n)),
                "deviation": deviation.take(row),
                "whitened": pa.array((apart / n @ axes).ravel()),
                "explained": pa.array(np.tile(explained, batch.num_rows)),
                "identity_error": pa.array(np.full(len(row), error)),
            }
            yield pa.RecordBatch.from_pydict(made)

    return rows.mapInArrow(coordinates, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
