"""Nearest neighbours of embeddings by multi-index hashing.

Every vector gets a binary code, one bit for the sign of each coordinate after a
learned rotation. The code is split into parts of 16 bits and indexed by each of
them. Two codes within a radius of r bits have a part that differs in at most
r // parts bits, so looking up near parts finds every code within the radius; the
vectors behind those codes are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterhouse.llm.storage import release, stored
from rosterhouse.llm.sums import finite, matrix
from rosterhouse.sources.tables import read_table

NEAREST = 10
# Every vector with an id divisible by this is a query.
QUERY_STEP = 100

BITS, PART_BITS = 64, 16
# A part's first bits name its cell. A task holds one slice of a cell and one block of queries.
CELL_BITS = 4
SLICE, BLOCK = 16_384, 4096
# The rotation and the radius are fitted on at most this many vectors, and the radius on so many queries among them.
SAMPLE, SAMPLE_QUERIES = 10_000, 500
ROUNDS = 30
# The radius holds this part of the nearest neighbours within the sample. Those among all vectors are nearer still.
WITHIN = 0.98
SEED = 5


@dataclass
class Codes:
    """Sign codes after a rotation, and the radius within which neighbours are found."""

    mean: np.ndarray
    turn: np.ndarray
    radius: int

    def of(self, x: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(x), BITS), bool)
        bits[:, :self.turn.shape[1]] = (x - self.mean) @ self.turn > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]


def fit_codes(sample: np.ndarray, nearest: int = NEAREST) -> Codes:
    """Learns the rotation by iterative quantisation: it brings the rows near to the corners of a cube."""
    mean = sample.mean(axis=0)
    x = sample - mean
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :BITS]
    x = x @ axes
    turn = np.linalg.qr(np.random.default_rng(SEED).normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
        turn = (left @ right).T
    codes = Codes(mean, axes @ turn, BITS)
    bits, some = codes.of(sample), min(len(sample), SAMPLE_QUERIES)
    far = (x[:some] ** 2).sum(axis=1)[:, None] + (x ** 2).sum(axis=1) - 2 * x[:some] @ x.T
    far[np.arange(some), np.arange(some)] = np.inf
    found = np.argsort(far, axis=1)[:, :min(nearest, len(sample) - 1)]
    if found.size:
        codes.radius = int(np.quantile(np.bitwise_count(bits[:some, None] ^ bits[found]), WITHIN, method="higher"))
    return codes


def reaches(radius: int) -> list[int]:
    """For each part, in how many bits it may differ so that every code within the radius is found by some part."""
    parts = BITS // PART_BITS
    found = [radius // parts - (i > radius % parts) for i in range(parts)]
    everything = next((i for i, r in enumerate(found) if r >= PART_BITS), parts)
    return found[:everything + 1]


def _part(codes: np.ndarray, i: int) -> np.ndarray:
    return codes >> np.uint64(PART_BITS * i) & np.uint64((1 << PART_BITS) - 1)


def _within(queries: np.ndarray, codes: np.ndarray, part: int, radius: int) -> np.ndarray:
    """Which codes lie within the radius of which queries, each pair at the first part that finds it."""
    differ = queries[:, None] ^ codes
    hits = np.bitwise_count(differ) <= radius
    for i, reach in enumerate(reaches(radius)[:part + 1]):
        near = np.bitwise_count(_part(differ, i)) <= reach
        hits &= near if i == part else ~near
    return hits


def _search(queries: DataFrame, items: DataFrame, radius: int, nearest: int, width: int) -> DataFrame:
    """(query_id, vec_id, score): of each query's codes within the radius, the nearest of every slice."""
    reach, cells = reaches(radius), 1 << CELL_BITS
    cell = lambda i: F.shiftrightunsigned("code", PART_BITS * (i + 1) - CELL_BITS).bitwiseAND(F.lit(cells - 1)).cast("int")
    by_part = F.posexplode(F.array(*[cell(i) for i in range(len(reach))])).alias("part", "cell")
    sizes = items.select(by_part).groupBy("part", "cell").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    blocks = -(-queries.count() // BLOCK)
    key = ["part", "cell", "slice", "block"]
    # One row for each cell of each part: 64 at most.
    index = (items.select("*", by_part).join(F.broadcast(sizes), ["part", "cell"])
                  .withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    near_cell = F.bit_count(F.col("cell").bitwiseXOR(F.col("own"))) <= F.get(F.array(*map(F.lit, reach)), F.col("part"))
    probes = (queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                             F.posexplode(F.array(*[cell(i) for i in range(len(reach))])).alias("part", "own"))
                     .join(F.broadcast(sizes), "part").where(near_cell)
                     .withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)"))))

    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and known.num_rows:
            asked, known, part = asked.combine_chunks(), known.combine_chunks(), known["part"][0].as_py()
            (q_ids, q_codes, q), (ids, codes, x) = (
                (t["vec_id"].to_numpy(), t["code"].to_numpy().view(np.uint64), matrix(t["embedding"].combine_chunks(), width))
                for t in (asked, known))
            for at in range(0, len(q), 64):
                hits = _within(q_codes[at:at + 64], codes, part, radius) & (q_ids[at:at + 64, None] != ids)
                for k, row in enumerate(hits, at):
                    near = np.flatnonzero(row)
                    score = np.sqrt(((x[near] - q[k]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:nearest]
                    found.append((np.full(len(best), q_ids[k]), ids[near[best]], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    sent = ["vec_id", "code", "embedding", *key]
    # toDF gives columns of their own to the queries, which are rows of the index too.
    return (probes.select(*sent).toDF(*sent).groupBy(*key).cogroup(index.select(*sent).groupBy(*key))
                  .applyInArrow(compare, "query_id long, vec_id long, score double"))


def nearest_vectors(vectors: DataFrame, query_step: int = QUERY_STEP, nearest: int = NEAREST) -> DataFrame:
    """Each query's nearest vectors by Euclidean distance: query_id, rank (from 1), vec_id and score (the distance).

    Queries are the vectors whose vec_id is divisible by ``query_step``; every other
    row is a candidate for them, and equal distances go by vec_id. A query for which
    the radius holds too few codes is searched again without one, so each gets
    ``nearest`` rows, or all candidates if there are fewer.

    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do rows without a vec_id. Shorter vectors count as ending in zeros. Repeated
    rows are found each time; of a repeated query id the smallest vector asks. Other
    columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = stored(rows, "neighbours")
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if n < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    codes = fit_codes(matrix(sample["embedding"].combine_chunks(), width), nearest)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code = codes.of(matrix(batch.column(1), width)).view(np.int64)
                yield pa.record_batch([*batch.columns, pa.array(code)], names=["vec_id", "embedding", "code"])

    items = stored(rows.mapInArrow(encode, "vec_id long, embedding array<double>, code long"), "neighbours")
    release(rows)
    asked = items.where(F.col("vec_id") % query_step == 0)
    asked = asked.groupBy("vec_id").agg(F.min(F.struct("embedding", "code")).alias("v")).select("vec_id", "v.*")

    found = []
    for radius in sorted({codes.radius, BITS}):
        best = Window.partitionBy("query_id").orderBy("score", "vec_id")
        ranked = (_search(asked, items, radius, nearest, width).withColumn("rank", F.row_number().over(best))
                  .where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))
        ranked = stored(ranked, "neighbours")
        enough = ranked.where(F.col("rank") == nearest).select(F.col("query_id").alias("vec_id"))
        missing = asked.join(enough, "vec_id", "left_anti")
        if radius == BITS or missing.isEmpty():
            found.append(ranked)
            break
        found.append(ranked.join(missing.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti"))
        asked = missing
    return reduce(DataFrame.unionByName, found)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"))
