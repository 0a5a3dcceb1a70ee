"""Whitening of embeddings, with covariances found from variances alone.

Components are rounded to whole steps, so that all sums are exact. Spark
aggregates squared centred values for each dimension and for the sum of each two
dimensions. By polarisation, the covariance of two dimensions is half of what the
variance of their sum exceeds their own variances by. The covariance matrix is
put together from these on the driver (dimensions by dimensions, whatever the
number of vectors), and its eigenvectors give the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.staging import staged

#: Steps to 1, and what is added to make the numbers positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Vectors with a component of this size or more are left out.
TOO_LARGE = 1e12
#: A component with a smaller part of the largest variance has none but rounding errors.
LEAST_VARIANCE = 1e-12

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_steps(table: DataFrame) -> DataFrame:
    """(vec_id, x): vectors as whole numbers; those that are null, empty or hold null, non-finite or too large components are left out.

    Of vectors with different lengths, only those with the most frequent one stay (of equally frequent ones, the longest).
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= TOO_LARGE))
    usable = table.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~bad)
    rows = usable.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths.length if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(values: np.ndarray, factor: int = 1) -> np.ndarray:
    """The values in a type in which squares of twice the values, times `factor`, can be added up exactly."""
    most = 2.0 * factor * (1 + float(np.abs(values).max(initial=0)))
    return values if most * most * max(values.shape) < 2**62 else values.astype(object)


def _middle(rows: DataFrame) -> np.ndarray:
    """The mean of all `rows` (x), rounded down."""
    sums = rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("total"), F.count("*").alias("n"))
    return np.array([int(r.total) // r.n for r in sums.orderBy("i").collect()])  # a row for each dimension


def centred_squares(rows: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
    """For each dimension (i, i), and for the sum of each two (i, j): the sum of x - centre over all `rows` (x), and that of its square."""

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _exact(_matrix(batch.column(0)) - centre)
            for i in range(y.shape[1]):
                both = y[:, i:] + y[:, i : i + 1]
                both[:, 0] = y[:, i]
                sums, squared = both.sum(axis=0), (both * both).sum(axis=0)
                columns = [[i] * len(sums), range(i, y.shape[1]), map(str, sums.tolist()), map(str, squared.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), *(pa.array(x, pa.string()) for x in columns[2:])], names=["i", "j", "total", "squares"])

    parts = rows.select("x").mapInArrow(squares, "i int, j int, total string, squares string")
    sums = parts.groupBy("i", "j").agg(*(F.sum(F.col(x).cast("decimal(38,0)")).alias(x) for x in ("total", "squares")))
    return {(r.i, r.j): (int(r.total), int(r.squares)) for r in sums.collect()}  # a row for each two dimensions


def covariance(sums: dict[tuple[int, int], tuple[int, int]], n: int) -> np.ndarray:
    """The covariance matrix (divisor `n`) from the result of `centred_squares`; exact until the last rounding."""
    variance = {at: Fraction(squares * n - total * total, n * n) for at, (total, squares) in sums.items()}
    size = max(i for i, _ in sums) + 1
    out = np.zeros((size, size))
    for (i, j), value in variance.items():
        out[i, j] = out[j, i] = float(value if i == j else (value - variance[i, i] - variance[j, j]) / 2)
    return out


def _identity_error(distinct: DataFrame, project, n: int) -> float:
    """The largest difference between the covariance of the whitened rows and the identity matrix."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = project(_matrix(batch.column(0)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(white.shape[1] ** 2)), pa.array((white.T @ white).ravel())], names=["at", "product"])

    sums = distinct.select("x").mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product").alias("product"))
    found = np.array([r["product"] for r in sums.orderBy("at").collect()]) / n  # the whitened rows have mean zero
    return float(np.abs(found - np.eye(int(len(found) ** 0.5)).ravel()).max(initial=0))


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened components of each vector of `table` (vec_id, embedding), by falling variance.

    Means and covariances are those of the distinct vectors in whole steps, so
    that copies don't count. Returns a row for each vector and component (from 1):
    vec_id, component, n (distinct vectors), deviation (the sum of (n * x - sum of
    x) squared over the dimensions; null where a long can't hold it), whitened,
    explained (the component's share of the variance) and identity_error (how far
    the covariance of the result is from the identity, at most).

    Vectors that `whole_steps` leaves out have no rows. `whitened` is null for
    components in which the vectors don't differ; an empty table gives no rows.
    """
    rows = staged(whole_steps(table), "whole-steps")
    distinct = staged(rows.groupBy("x").agg(F.count("*").alias("copies")).select("x"), "distinct-vectors")
    n = distinct.count()
    if not n:
        return table.sparkSession.createDataFrame([], RESULT)
    centre = _middle(distinct)
    sums = centred_squares(distinct, centre)
    v = covariance(sums, n)
    totals = np.array([sums[i, i][0] for i in range(len(v))])  # what the rounding of the centre leaves: less than n
    mean = totals / n
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    filled = values > LEAST_VARIANCE * values[0]
    scaled = vectors[:, filled] / np.sqrt(values[filled])
    explained = values / (np.trace(v) or 1.0)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - mean) @ scaled

    error = _identity_error(distinct, project, n)

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column(1)), len(values)
            if not len(x):
                continue
            white = np.full((len(x), k), np.nan)
            white[:, filled] = project(x)
            off = n * _exact(x - centre, n) - totals
            deviation = pa.array([d if d < 2**63 else None for d in (off * off).sum(axis=1).tolist()], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=[field.split()[0] for field in RESULT.split(", ")],
            )

    return rows.mapInArrow(whitened, RESULT)
