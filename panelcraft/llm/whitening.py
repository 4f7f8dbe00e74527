"""Whitening of embeddings: uncorrelated components of variance one.

Vectors hold whole numbers, as quantised embeddings do. Sums and products of
whole numbers are exact, so neither a large common offset nor the way Spark
cuts the table into tasks leaves a trace in the result.

The covariance is split by pivoted Cholesky into a triangular factor, and
one-sided Jacobi rotations make the columns of that factor orthogonal. Their
squared lengths are then the eigenvalues and their directions the components.
Small eigenvalues come out as precisely as large ones, which matters here
because whitening divides by their roots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import without
from panelcraft.llm.wordarrays import ranges
from panelcraft.session import scratch_table

MOST_COMPONENTS = 32
# Up to here every whole number is a double.
_EXACT = 2.0**53


@dataclass
class Whitening:
    """n vectors with sums ``center * n + rest`` for each dimension, and what whitens them.

    components has one unit row for each eigenvalue, largest first. explained
    is each one's share of the total variance, and identity_error the largest
    deviation of the whitened covariance from the identity.
    """

    n: int
    center: np.ndarray
    rest: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor g with g @ g.T == a, one column for each rank of the symmetric ``a``.

    Its rows keep the order of ``a``; in the order of the pivots it is
    triangular. What rounding leaves of a dependent dimension is no rank.
    """
    left = a.diagonal().copy()
    least = 16 * len(a) * np.finfo(float).eps * left
    columns: list[np.ndarray] = []
    while len(left) and (left > least).any():
        pivot = int(np.argmax(np.where(left > least, left, -1)))
        column = a[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(a)))
        column[left == 0] = 0
        column /= np.sqrt(left[pivot])
        column[pivot] = np.sqrt(left[pivot])
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(a), len(columns))


def orthogonal_columns(g: np.ndarray) -> np.ndarray:
    """``g`` turned by plane rotations until no two of its columns overlap.

    Every sweep meets all pairs of columns, half of them at a time, as in a
    tournament where one player keeps the seat and the others move on.
    """
    g = np.append(g, np.zeros((len(g), g.shape[1] % 2)), axis=1)
    seats = np.arange(g.shape[1])
    half = len(seats) // 2
    for _ in range(60):
        turned = False
        for _ in range(len(seats) - 1):
            i, j = seats[:half], seats[:half - 1:-1]
            a, b = g[:, i], g[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                i, j, a, b = i[turn], j[turn], a[:, turn], b[:, turn]
                slope = (bb[turn] - aa[turn]) / (2 * ab[turn])
                t = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                c = 1 / np.hypot(1, t)
                g[:, i], g[:, j] = c * (a - t * b), c * (t * a + b)
            seats[1:] = np.roll(seats[1:], 1)
        if not turned:
            break
    return g


def components_of(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues above zero, largest first, and their unit eigenvectors as rows; the largest entry is positive."""
    g = orthogonal_columns(pivoted_cholesky(covariance))
    values = (g * g).sum(0)
    order = np.argsort(-values, kind="stable")[:int((values > 0).sum())]
    rows = (g[:, order] / np.sqrt(values[order])).T
    largest = np.take_along_axis(rows, np.abs(rows).argmax(1)[:, None], 1) if len(rows) else rows
    return values[order], rows * np.sign(largest)


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) of the usable vectors for each length that occurs."""
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    first = np.cumsum(length) - length
    for size in np.unique(length[length > 0]):
        rows = np.flatnonzero(length == size)
        matrix = values[ranges(first[rows], length[rows])].reshape(-1, size)
        usable = (np.abs(matrix) <= _EXACT).all(1)
        yield rows[usable], np.floor(matrix[usable])


def _whole(values: np.ndarray) -> pa.Array:
    return pa.array([int(v) for v in values], pa.decimal128(38, 0))


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length the number of vectors (place -1) and the sum at every place."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, matrix in _vectors(batch["vector"]):
            size = matrix.shape[1]
            found = np.append(matrix.astype(np.int64).astype(object).sum(0) if np.abs(matrix).max(initial=0) * len(matrix) > _EXACT
                              else matrix.sum(0).astype(np.int64).astype(object), len(matrix))
            totals[size] = totals.get(size, 0) + found
    for size, total in totals.items():
        place = np.append(np.arange(size), -1).astype(np.int32)
        yield pa.record_batch([pa.array(np.full(size + 1, size, np.int32)), pa.array(place), _whole(total)],
                              ["size", "place", "total"])


def _sum_products(size: int, center: np.ndarray):
    """A task that sums the products of every two places, less the center."""
    i, j = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(i), object)
        for batch in batches:
            for _, matrix in _vectors(batch["vector"]):
                if matrix.shape[1] != size or not len(matrix):
                    continue
                matrix = matrix - center
                # So many rows at once that no sum of products outgrows the whole numbers a double can hold.
                step = int(max(1, _EXACT // max(1.0, np.abs(matrix).max() ** 2)))
                for low in range(0, len(matrix), step):
                    part = matrix[low:low + step]
                    total = total + np.array([int(v) for v in (part.T @ part)[i, j]], object)
        yield pa.record_batch([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), _whole(total)], ["i", "j", "total"])

    return run


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = MOST_COMPONENTS) -> Whitening | None:
    """Fit on all usable vectors of ``column``; None if there are none.

    The driver receives one row for each dimension and each pair of them,
    whatever the number of vectors.
    """
    read = vectors.select(F.col(column).cast("array<double>").alias("vector"))
    sums = scratch_table(
        read.mapInArrow(_sum_vectors, "size int, place int, total decimal(38,0)")
        .groupBy("size", "place").agg(F.sum("total").alias("total")), "vector-sums")
    usual = sums.where("place = -1").orderBy(F.desc("total"), F.desc("size")).head()
    if usual is None or not usual["total"]:
        return None
    size, n = usual["size"], int(usual["total"])
    total = [int(r["total"]) for r in sums.where(f"size = {size} AND place >= 0").orderBy("place").collect()]
    center = [(2 * s + n) // (2 * n) for s in total]
    rest = [s - n * c for s, c in zip(total, center)]

    products = read.mapInArrow(_sum_products(size, np.array(center, float)), "i int, j int, total decimal(38,0)")
    covariance = np.zeros((size, size))
    for i, j, product in products.groupBy("i", "j").agg(F.sum("total")).collect():
        covariance[i, j] = covariance[j, i] = (n * int(product) - rest[i] * rest[j]) / n**2
    values, components = components_of(covariance)
    values, components = values[:most], components[:most]
    scaled = components / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, np.array(center, np.int64), np.array(rest, np.int64), values, components,
                     values / (np.trace(covariance) or 1.0), float(error))


def _apply(model: Whitening) -> Column:
    kind = "struct<deviation: bigint, whitened: array<double>>"
    size = len(model.center)
    scaled = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    @F.arrow_udf(kind)
    def project(column: pa.Array) -> pa.Array:
        whitened: list = [None] * len(column)
        deviation: list = [None] * len(column)
        for rows, matrix in _vectors(column):
            if matrix.shape[1] != size:
                continue
            matrix = matrix - model.center
            far = ((model.n * matrix - model.rest) ** 2).sum(1)
            exact = ((model.n * matrix.astype(np.int64) - model.rest) ** 2).sum(1)
            found = (matrix - model.rest / model.n) @ scaled
            for row, values, d, estimate in zip(rows, found, exact, far):
                whitened[row] = values
                deviation[row] = int(d) if estimate < 2.0**62 else None
        return pa.StructArray.from_arrays(
            [pa.array(deviation, pa.int64()), pa.array(whitened, pa.list_(pa.float64()))], ["deviation", "whitened"])

    return project


def whiten(vectors: DataFrame, column: str = "embedding", most: int = MOST_COMPONENTS) -> DataFrame:
    """``vectors`` without ``column`` but whitened, on up to ``most`` components.

    Adds n (vectors fitted), deviation (the sum over dimensions of
    (n * value - sum)**2, NULL beyond a long), whitened (one number for each
    component, strongest first), explained (each component's share of the
    variance) and identity_error. Entries are rounded down to whole numbers.
    Left out are vectors that are NULL or empty, hold a NULL, a number that is
    not finite or one beyond 2**53, or are not of the commonest length (of
    equals the greatest). Repeated rows each count. If all vectors are equal
    there are no components; without vectors there are no rows. Input columns
    of the added names are replaced.
    """
    added = ("n", "deviation", "whitened", "explained", "identity_error")
    own = without(vectors, (*added, "_found"))
    kept = [f"`{c}`" for c in own.columns if c.lower() != column.lower()]
    model = fit_whitening(vectors, column, most)
    if model is None:
        empty = "CAST(NULL AS {}) AS {}"
        kinds = ("bigint", "bigint", "array<double>", "array<double>", "double")
        return own.limit(0).selectExpr(*kept, *[empty.format(kind, name) for kind, name in zip(kinds, added)])
    found = own.withColumn("_found", _apply(model).asNondeterministic()(F.col(column).cast("array<double>")))
    return found.where("_found.whitened IS NOT NULL").select(
        *kept, F.lit(model.n).cast("long").alias("n"), "_found.deviation", "_found.whitened",
        F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row for each vector (vec_id, embedding) and component, numbered from 1."""
    each = whiten(vectors.select("vec_id", "embedding"))
    return each.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")
