"""Near-duplicate embeddings, compared exactly tile by tile along principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.links import connected_components, spanning_links
from rosterhouse.llm.storage import stored
from rosterhouse.llm.sums import matrix, summed_matrix
from rosterhouse.sources.tables import read_table

MIN_COSINE = 0.95
# Vectors in one tile at most; two tiles are compared in one task.
TILE = 4096
# The first principal coordinate, from -1 to 1, is counted in this many steps.
STEPS = 512
# Leading dimensions whose products are summed before the rest is bounded, and again.
LEADING = 8
# Rows of a tile compared at a time.
ROWS = 512
# Rounding of a bound may not rule a pair out.
SLACK = 1e-9


def matching(a: np.ndarray, b: np.ndarray, least: float, leading: int = LEADING) -> np.ndarray | None:
    """Which rows of ``a`` and ``b`` (unit length, strongest dimensions first) have a product of at least ``least``.

    The product over the leading dimensions plus the product of the norms of what
    remains bounds the whole. Once no pair can reach ``least`` the comparison
    stops, with None; once few can, only those are finished.
    """
    width = a.shape[1]
    norms = [np.sqrt(np.cumsum(x[:, ::-1] ** 2, axis=1))[:, ::-1] for x in (a, b)]
    seen, total = 0, np.zeros((len(a), len(b)))
    while seen < width:
        upto = min(width, max(leading, 2 * seen))
        total += a[:, seen:upto] @ b[:, seen:upto].T
        seen = upto
        if seen == width:
            return total >= least
        open_pairs = total + norms[0][:, seen, None] * norms[1][None, :, seen] >= least - SLACK
        left = np.count_nonzero(open_pairs)
        if not left:
            return None
        if left < 0.01 * open_pairs.size:
            i, j = np.nonzero(open_pairs)
            good = total[i, j] + np.einsum("ij,ij->i", a[i, seen:], b[j, seen:]) >= least
            hits = np.zeros(total.shape, bool)
            hits[i[good], j[good]] = True
            return hits


def _ranges(counts: dict[int, int], reach: float) -> list[tuple[int, int, int, int, int, int]]:
    """Neighbouring steps joined into ranges of up to a tile: (range, first, last, slices, nearest, farthest).

    Vectors whose first coordinates differ by more than ``reach`` cannot match, so
    a range is compared with those from ``nearest`` to ``farthest`` only.
    """
    ranges: list[list[int]] = []
    for step, n in sorted(counts.items()):
        if ranges and ranges[-1][2] + n <= TILE:
            ranges[-1][1:] = [step, ranges[-1][2] + n]
        else:
            ranges.append([step, step, n])
    gap = lambda x, y: (max(x[0], y[0]) - min(x[1], y[1]) - 1) * 2 / STEPS
    near = [[j for j, y in enumerate(ranges) if gap(x, y) <= reach] for x in ranges]
    return [(i, x[0], x[1], -(-x[2] // TILE), near[i][0], near[i][-1]) for i, x in enumerate(ranges)]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest vec_id reachable over such links, and ``kept``
    marks the row whose own id that is. Vectors that are null, zero or hold null or
    non-finite components link with nothing. Shorter vectors count as ending in
    zeros. Equal vectors are compared once and counted each time; rows that repeat
    a vec_id count as rows of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = stored(rows.where(usable).groupBy("embedding").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first_id"))
                          .select(F.monotonically_increasing_id().alias("node"), "*"), "vectors")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1

    def unit(column: pa.Array) -> np.ndarray:
        x = matrix(column, width)
        x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large components stay finite
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = unit(batch.column(0))
        return x.T @ x

    axes = np.linalg.eigh(summed_matrix(distinct.select("embedding"), products, width, width))[1][:, ::-1]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = unit(batch.column(2)) @ axes
                step = np.clip((x[:, 0] + 1) * STEPS / 2, 0, STEPS - 1).astype(np.int32)
                yield pa.record_batch([*batch.columns[:2], pa.array(step), pa.array([r.tobytes() for r in x], pa.binary())],
                                      names=["node", "n", "step", "unit"])

    turned = stored(distinct.select("node", "n", "embedding").mapInArrow(turn, "node long, n long, step int, unit binary"),
                    "vectors")
    counts = {r["step"]: r["count"] for r in turned.groupBy("step").count().collect()}
    ranges = vectors.sparkSession.createDataFrame(
        _ranges(counts, np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK),
        "range int, first int, last int, slices int, nearest int, farthest int")
    of_step = ranges.select("range", "slices", F.explode(F.sequence("first", "last")).alias("step"))
    tiles = (turned.join(F.broadcast(of_step), "step")  # at most STEPS rows
                   .groupBy("range", F.pmod(F.xxhash64("node"), "slices").cast("int").alias("slice"))
                   .agg(F.collect_list(F.struct("node", "n", "unit")).alias("items")))
    tiles = stored(tiles.select("range", "slice", *[F.col(f"items.{c}").alias(c) for c in ("node", "n", "unit")]), "tiles")

    partners = (ranges.select("range", F.explode(F.sequence("nearest", "farthest")).alias("other"))
                      .join(ranges.select(F.col("range").alias("other"), "slices"), "other"))
    number = lambda r, s: F.col(r).cast("long") * (1 << 31) + F.col(s)
    sent = (tiles.join(F.broadcast(partners), "range")  # at most STEPS * STEPS rows
                 .withColumn("other_slice", F.explode(F.expr("sequence(0, slices - 1)")))
                 .select(number("range", "slice").alias("tile"), number("other", "other_slice").alias("other"),
                         F.struct("node", "n", "unit").alias("left")))
    # Of the two orders of a pair of tiles one is compared, now this and now that, to spread the work.
    one_order = "tile = other OR ((tile + other + shiftright(tile + other, 31)) % 2 = 0) = (tile < other)"
    pairs = (sent.where(one_order).join(tiles.select(number("range", "slice").alias("other"),
                                                     F.struct("node", "n", "unit").alias("right")), "other")
                 .select("left.*", "right.*", F.expr("tile = other").alias("same"))
                 .toDF("a", "a_n", "a_unit", "b", "b_n", "b_unit", "same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, a_n, a_unit, b, b_n, b_unit = (batch.column(c)[i].values for c in range(6))
                a, a_n, b, b_n = (x.to_numpy() for x in (a, a_n, b, b_n))
                x, y = (np.frombuffer(b"".join(u.to_pylist()), np.float64).reshape(-1, width) for u in (a_unit, b_unit))
                yield from _links(a, a_n, x, b, b_n, y, batch.column(6)[i].as_py(), min_cosine)

    # Links have two ends; rows with one end carry how many rows a tile links to it.
    found = stored(pairs.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    roots = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    degrees = found.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("links"))
    grouped = (distinct.join(degrees.withColumnRenamed("a", "node"), "node", "left").join(roots, "node", "left")
                       .select("embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                               F.coalesce("root", "node").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("smallest"))
    groups = grouped.join(smallest, "root").select(F.col("embedding").alias("of"), "links", "smallest")
    wanted = F.when(usable, F.col("embedding"))
    return rows.join(groups, wanted == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("of").isNull(), F.col("vec_id")).otherwise(F.col("smallest")).alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(a, a_n, x, b, b_n, y, same: bool, least: float) -> Iterator[pa.RecordBatch]:
    names, to_b = ["a", "b", "n"], np.zeros(len(b), np.int64)
    record = lambda i, j, n: pa.record_batch([pa.array(i, pa.int64()), pa.array(j, pa.int64()), pa.array(n, pa.int64())], names=names)
    for at in range(0, len(a), ROWS):
        nodes = a[at:at + ROWS]
        hits = matching(x[at:at + ROWS], y, least)
        if hits is None:
            continue
        if same:
            hits[np.arange(len(nodes)), np.arange(at, at + len(nodes))] = False
        if hits.any():
            to_a = hits @ b_n
            linked = np.flatnonzero(to_a)
            yield record(nodes[linked], [None] * len(linked), to_a[linked])
            if not same:
                to_b += a_n[at:at + ROWS] @ hits
            tails, heads = spanning_links(hits, nodes, b)
            yield record(tails, heads, [None] * len(tails))
    linked = np.flatnonzero(to_b)
    if len(linked):
        yield record(b[linked], [None] * len(linked), to_b[linked])


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
