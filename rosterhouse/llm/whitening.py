"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

The components are the right singular vectors of the centred rows X. Each step
takes one pass over the rows: the executors multiply X by a short vector and the
result by X transposed. The left vectors of the bidiagonalisation are as long as
the table and never stored: each is X times a short vector that the driver keeps,
and so are its products with all others, which full reorthogonalisation needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored
from rosterhouse.llm.sums import finite, matrix, summed_matrix, summed_vector
from rosterhouse.sources.tables import read_table

COMPONENTS = 32
# An entry c is counted as the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
# Entries from here on have no exact whole number.
LARGEST = 2.0 ** 46
# Whole numbers are summed in two parts of this many bits, so that sums of long tables stay exact.
LOW_BITS = 26
# A task gets at least this many entries in each pass, if there are so many: small ones are all overhead.
TASK_ENTRIES = 1 << 20
SEED = 11
# Residual, relative to the largest singular value, at which the components have converged.
TOLERANCE = 1e-13
# Singular values below this part of the largest are those of directions without variance.
LEAST = 1e-10

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def bidiagonalised(products: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int,
                   wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of a matrix X and their right vectors, as columns.

    ``products`` takes w and returns X'Xw and the squared length of Xw.
    """
    draw = np.random.default_rng(SEED)
    right = np.zeros((0, width))  # orthonormal v
    short = np.zeros((0, width))  # w of each left vector u = Xw, which are orthonormal too
    back = np.zeros((0, width))  # X'u of each left vector
    largest = 0.0

    def next_right(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        return v

    v = draw.normal(size=width)
    while len(right) < width:
        right = np.vstack([right, v / np.linalg.norm(v)])
        w = right[-1] - short.T @ (back @ right[-1])
        g, squared = products(w)
        again = short @ g  # products of Xw with the left vectors, zero but for rounding
        w, g, length = w - short.T @ again, g - back.T @ again, np.sqrt(max(0.0, squared - again @ again))
        largest = max(largest, length)
        if length > LEAST * largest:
            short, back = np.vstack([short, w / length]), np.vstack([back, g / length])
            v = next_right(back[-1])
        else:
            v = np.zeros(width)
        rest = np.linalg.norm(v)
        small = back @ right.T  # bidiagonal, but for rounding
        if len(small):
            turned, values, _ = np.linalg.svd(small)
            largest = max(largest, values[0])
            if len(values) >= wanted and np.abs(rest * turned[-1, :wanted]).max() <= TOLERANCE * largest:
                break
        if rest <= TOLERANCE * largest and len(right) < width:
            v = next_right(draw.normal(size=width))  # X maps what was found onto itself: start anew beside it
    if not largest:
        return np.zeros(0), np.zeros((width, 0))
    _, values, turned = np.linalg.svd(back @ right.T, full_matrices=False)
    kept = min(wanted, np.count_nonzero(values > LEAST * values[0]))
    return values[:kept], right.T @ turned[:kept].T


@dataclass
class Center:
    """The exact means of whole-number columns: sums // n, and what remains over n."""

    n: int
    mean: np.ndarray
    rest: np.ndarray

    def rows(self, batch: pa.RecordBatch) -> np.ndarray:
        """The rows of a batch less their means, as doubles."""
        return self.from_mean(batch) - self.rest / self.n

    def from_mean(self, batch: pa.RecordBatch) -> np.ndarray:
        return whole(batch.column(1), len(self.mean)) - self.mean

    def deviations(self, batch: pa.RecordBatch) -> pa.Array:
        """The sum of (n * x - sum)^2 of each row, exact; null where it has no long."""
        x = self.from_mean(batch)
        fits = (self.n * self.rows(batch)) ** 2 @ np.ones(x.shape[1]) < 2.0 ** 62
        x[~fits] = 0
        return pa.array(((self.n * x - self.rest * fits[:, None]) ** 2).sum(axis=1), pa.int64(), mask=~fits)


def whole(column: pa.Array, width: int) -> np.ndarray:
    """Lists of entries as rows of whole numbers; shorter ones count as ending in zeros."""
    return np.floor(SCALE * matrix(column, width)).astype(np.int64) + OFFSET


def _center(rows: DataFrame, width: int) -> Center:
    def parts(batch: pa.RecordBatch) -> np.ndarray:
        x = whole(batch.column(1), width)
        return np.concatenate([(x >> LOW_BITS).sum(axis=0), (x & ((1 << LOW_BITS) - 1)).sum(axis=0), [len(x)]])

    sums = [int(s) for s in summed_vector(rows, parts, 2 * width + 1)]
    n, totals = sums[-1], [(high << LOW_BITS) + low for high, low in zip(sums[:width], sums[width:-1])]
    means = [divmod(total, n) for total in totals]
    return Center(n, *(np.array(x, np.int64) for x in zip(*means)))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector along the principal components of all, scaled to unit variance.

    One row per vector and component, numbered from 1 by falling variance: vec_id,
    component, n (vectors), deviation (the vector's exact squared distance from the
    mean in whole numbers, times n squared; null if it has no long), whitened,
    explained (the component's part of all variance) and identity_error (how far
    the covariance of all whitened values is from the identity at most).

    Vectors that are null, hold null or non-finite entries or entries of 2**46 and
    more have no rows. Shorter vectors count as ending in zeros. Repeated rows count
    each time. Directions without variance are no components, so an empty table, a
    single vector and equal vectors give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    entries = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), entries.alias("embedding"))
    rows = stored(rows.where(finite(F.col("embedding")) & F.forall("embedding", lambda x: F.abs(x) < LARGEST)), "whitening")
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    nothing = spark.createDataFrame([], SCHEMA + ", identity_error double")
    if not width:
        return nothing
    center = _center(rows, width)
    rows = rows.coalesce(-(-center.n * width // TASK_ENTRIES))
    spread = summed_vector(rows, lambda batch: (center.rows(batch) ** 2).sum(axis=0), width).sum()

    def products(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            x = center.rows(batch)
            along = x @ w
            return np.append(along @ x, along @ along)

        found = summed_vector(rows, part, width + 1)
        return found[:-1], float(found[-1])

    values, axes = bidiagonalised(products, width, min(components, width)) if spread else (np.zeros(0), None)
    found = len(values)
    if not found:
        return nothing
    scaled, explained = axes * (np.sqrt(center.n) / values), values ** 2 / spread

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        x = center.rows(batch) @ scaled
        return np.column_stack([x.T @ x, x.sum(axis=0)]) / center.n

    sums = summed_matrix(rows, covariance, found, found + 1)
    error = np.abs(sums[:, :-1] - np.outer(sums[:, -1], sums[:, -1]) - np.eye(found)).max()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := batch.num_rows:
                each = pa.array(np.repeat(np.arange(n), found))
                yield pa.record_batch([
                    batch.column(0).take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), n)),
                    pa.array(np.full(n * found, center.n)), center.deviations(batch).take(each),
                    pa.array((center.rows(batch) @ scaled).ravel()), pa.array(np.tile(explained, n))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(whiten, SCHEMA).withColumn("identity_error", F.lit(float(error)))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their first 32 principal components, whitened."""
    return whitened_vectors(read_table(spark, sf_dir, "embeddings"))
