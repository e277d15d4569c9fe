"""Whiten embeddings: turn them to their principal directions and scale each to unit variance.

The covariance is that of the distinct vectors, so copies of a document don't bend the space. Spark
gathers it from all of them; what reaches the driver is one square matrix of the vectors' dimension.

Its eigenvectors come from spectral divide and conquer. The orthogonal polar factor of the covariance,
shifted by a number between its eigenvalues, is +1 on the eigenvectors above the shift and -1 on those
below, which gives the projector onto either subspace. The matrix is split there, and both parts are
split again until each is a single direction. Polar factors are found by the QDWH iteration (Halley's
method with weights that follow the least singular value), which needs only QR factorisations and at
most a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from unirecord.llm.batches import ship_package
from unirecord.session import checkpoint_dir, new_run_id

#: Entries are rounded down to multiples of 1 / STEPS, so that equal vectors are found exactly.
STEPS = 256
EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix without the eigenvalue 0, by QDWH."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))  # no singular value is smaller
    for _ in range(12):
        square = max(least, EPSILON) ** 2
        root = math.sqrt(1 + (4 * (1 - square) / square ** 2) ** (1 / 3))
        a = root + math.sqrt(8 - 4 * (root ** 2 - 1) + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)]))
        following = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        change, x = np.linalg.norm(following - x), following
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if change < 1e-14 * size:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first directions span one invariant subspace, the others the rest.

    None if no shift tells eigenvalues apart: then they are equal to rounding.
    """
    size = len(matrix)
    spread = np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size))
    start = np.random.default_rng(size).standard_normal((size, size))
    for shift in (np.median(np.diag(matrix)), *(np.trace(matrix) / size + spread * np.array([0, 1, -1, 3, -3, 7, -7]) / (16 * size))):
        try:
            factor = polar_factor(matrix - shift * np.eye(size))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            continue
        projector = (np.eye(size) + factor) / 2
        rank = round(float(np.trace(projector)))
        if 0 < rank < size and np.linalg.norm(factor @ factor - np.eye(size)) < 1e-10 * size:
            span, _ = np.linalg.qr(projector @ start[:, :rank])
            basis, _ = np.linalg.qr(projector @ span, mode="complete")
            return basis, rank
    return None


def invariant_directions(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Eigenvectors of a symmetric matrix, as columns in no order; ``scale`` is the norm of the whole problem."""
    size = len(matrix)
    if size == 1 or np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size)) <= size * EPSILON * scale:
        return np.eye(size)
    found = split(matrix)
    if found is None:
        return np.eye(size)
    basis, rank = found
    turned = basis.T @ matrix @ basis
    turned = (turned + turned.T) / 2
    return np.hstack([basis[:, :rank] @ invariant_directions(turned[:rank, :rank], scale),
                      basis[:, rank:] @ invariant_directions(turned[rank:, rank:], scale)])


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance from the largest down, and unit eigenvectors as columns.

    A last correction takes out what rounding left between the directions. The largest entry of each is positive.
    """
    scale = float(np.linalg.norm(matrix))
    x = invariant_directions(matrix, scale)
    for _ in range(2):
        lack, turned = np.eye(len(x)) - x.T @ x, x.T @ matrix @ x
        values = np.diag(turned) / (1 - np.diag(lack))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > 1e-8 * scale
        x = x + x @ np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order], x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])


class Whitening(NamedTuple):
    """What whitening needs to know of the vectors it was fitted to."""

    n: int                  # distinct vectors
    sums: np.ndarray        # their exact sum in each dimension, in steps
    variances: np.ndarray   # of each component, from the largest down
    directions: np.ndarray  # unit columns
    explained: np.ndarray   # share of all variance
    identity_error: float = math.nan  # of the covariance of the whitened vectors

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of vectors in steps; not a number where a component has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scales = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (x - self.sums.astype(float) / max(1, self.n)) @ self.directions * scales


def in_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole steps, of rows whose vector is complete and finite."""
    entries = F.col(vector_col)
    whole = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vectors.where(entries.isNotNull() & whole).select(
        F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def blocks(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the vectors in its last column as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.columns[-1].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def covariance(vectors: DataFrame, dimension: int, centre: np.ndarray, n: int, change=lambda x: x) -> np.ndarray:
    """Covariance of ``change(x)``, with ``centre`` taken off before anything is multiplied.

    Each task adds up its vectors; the rows of these sums are then added up across tasks.
    """
    schema = "row int, sums array<double>"
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    ship_package(vectors.sparkSession.sparkContext)

    def rows(matrix: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row, sums in matrix.items():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([sums], arrow[1].type)], schema=arrow)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, x in blocks(batches, dimension):
            off = change(x) - centre
            total = total + np.vstack([off.T @ off, off.sum(axis=0)])
        if np.ndim(total):
            yield from rows(dict(enumerate(total)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[row] = totals.get(row, 0.0) + sums.values.to_numpy()
        yield from rows(totals)

    summed = vectors.select("x").mapInArrow(products, schema).repartition("row").mapInArrow(add_up, schema)
    total = np.array([row.sums for row in sorted(summed.collect(), key=lambda r: r.row)])  # dimension x dimension
    rest = total[-1] / n  # what the centre was off by
    return total[:-1] / n - np.outer(rest, rest)


def fit(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening | None:
    """Fit whitening to the distinct vectors of a table; None if it has none that are complete and finite.

    Vectors of another length than the most frequent one can't be compared with it and raise an error.
    """
    spark = vectors.sparkSession
    path = f"{checkpoint_dir(spark)}/distinct_vectors_{new_run_id()}"
    in_steps(vectors, id_col, vector_col).select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n, least, dimension = distinct.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n or not dimension:
        return None
    if least != dimension:
        raise ValueError(f"vectors have between {least} and {dimension} entries; whitening needs equal lengths")
    exact = (F.sum(F.col("x")[i].cast("decimal(20,0)")) for i in range(dimension))  # a sum of longs could overflow
    sums = np.array([int(v) for v in distinct.agg(F.array(*exact)).first()[0]], dtype=object)
    spread = covariance(distinct, dimension, np.rint(sums.astype(float) / n), n)
    variances, directions = eigenvectors(spread)
    variances = np.where(variances > dimension * EPSILON * np.abs(variances).max(), variances, 0.0)
    total = float(np.trace(spread))
    model = Whitening(n, sums, variances[:components], directions[:, :components],
                      variances[:components] / total if total else np.full(min(components, dimension), np.nan))
    real = int(np.count_nonzero(model.variances))
    if not real:
        return model
    after = covariance(distinct, dimension, np.zeros(real), n, lambda x: model.whiten(x)[:, :real])
    return model._replace(identity_error=float(np.abs(after - np.eye(real)).max()))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The whitened components of every complete and finite vector, and how far it is from the mean.

    Returns ``id_col``, ``deviation`` (the squared distance from the mean, in steps, times ``n`` squared: an
    exact whole number, null beyond 38 digits) and ``whitened``, with a null for components without variance. Rows whose vector is
    null or has a null, infinite or undefined entry are left out. Repeated rows stay repeated.
    Entries too large for a whole number of steps count as the largest. Other columns are dropped.
    """
    rows = in_steps(vectors, id_col, vector_col)
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    ship_package(vectors.sparkSession.sparkContext)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch, x in blocks(batches, len(known.sums)):
            about = np.abs(x * float(known.n) - known.sums.astype(float)).max()
            exact = x if about ** 2 * x.shape[1] < 2 ** 62 else x.astype(object)  # Python's integers don't overflow
            deviations = ((exact * known.n - known.sums.astype(exact.dtype)) ** 2).sum(axis=1)
            components = [[None if math.isnan(v) else v for v in row] for row in known.whiten(x).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.columns[0].cast(arrow[0].type), pa.array([Decimal(int(v)) if v < 10 ** 38 else None for v in deviations], arrow[1].type),
                 pa.array(components, arrow[2].type)], schema=arrow)

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """The first whitened components of every embedding, one row each, with what shows that the fit is sound.

    ``deviation`` is null where it is too large for a long.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = fit(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(v)) for v in model.explained))
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        shares[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
