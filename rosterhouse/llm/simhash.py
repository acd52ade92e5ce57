"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterhouse.llm.links import connected_components, spanning_links
from rosterhouse.llm.storage import stored
from rosterhouse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Fingerprints in one tile at most; two tiles are compared in one task.
TILE = 8192

# The bit counts of these many equal parts of a fingerprint make its cell.
PARTS = 4
PART_BITS = 64 // PARTS


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    A-Z are lowered, words end at ASCII white space, and repeated shingles count
    each time. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n]
    ends = ends[-n:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65536):
        pairs = zip(starts[at:at + 65536].tolist(), ends[at:at + 65536].tolist())
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, content, bits) of every document: a hash of its text and its fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([*batch.columns[:2], pa.array(bits.view(np.int64))], names=["doc_id", "content", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("content"), text).mapInArrow(
        compute, "doc_id long, content long, bits long")


def _cell(bits: Column, radius: int) -> Column:
    # Digits of a number whose base leaves room for the neighbours' steps.
    base = PART_BITS + 1 + 2 * radius
    counts = [F.bit_count(F.shiftrightunsigned(bits, PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1)))
              for i in range(PARTS)]
    return sum((c.cast("long") + radius) * base ** i for i, c in enumerate(counts))


def _steps(radius: int) -> list[int]:
    """From one cell to each cell that can hold a match, each pair of cells once.

    One differing bit changes the bit count of one part by one, so the counts of
    two fingerprints within the radius differ by at most the radius in total.
    """
    base = PART_BITS + 1 + 2 * radius
    steps = [sum(d * base ** i for i, d in enumerate(ds))
             for ds in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, ds)) <= radius]
    return sorted(s for s in steps if s >= 0)


def fingerprint_links(bits: DataFrame, max_distance: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    ``bits`` holds distinct fingerprints. They are gathered into tiles by the bit
    counts of their parts; tile pairs whose counts differ by more than the
    distance are never formed, all others are compared in full. Each group of
    matches is returned as a few links that span it, not as all its pairs.
    """
    cells = bits.select("bits", _cell(F.col("bits"), max_distance).alias("cell"))
    largest = cells.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    slices = -(-largest // tile) or 1
    tiles = (cells.groupBy("cell", F.pmod(F.xxhash64("bits"), F.lit(slices)).alias("slice"))
                  .agg(F.collect_list("bits").alias("items")))
    left = (tiles.withColumn("step", F.explode(F.array(*[F.lit(s).cast("long") for s in _steps(max_distance)])))
                 .select((F.col("cell") + F.col("step")).alias("cell"), "step",
                         F.col("slice").alias("left_slice"), F.col("items").alias("left_items")))
    pairs = (left.join(tiles, "cell").where("step > 0 OR left_slice <= slice")
                 .select("left_items", "items", F.expr("step = 0 AND left_slice = slice").alias("same")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails, heads = [], []
            for a, b, same in zip(_lists(batch.column(0)), _lists(batch.column(1)), batch.column(2).to_pylist()):
                for at in range(0, len(a), 512):
                    rows = a[at:at + 512]
                    hits = np.bitwise_count(rows[:, None] ^ b[None, :]) <= max_distance
                    if same:
                        hits[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
                    if hits.any():
                        x, y = spanning_links(hits, rows, b)
                        tails.append(x)
                        heads.append(y)
            if tails:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (tails, heads)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[s:e] for s, e in zip(ends[:-1], ends[1:]))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, content, bits, root, component_id) with one root for each component."""
    found = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_distance))
    linked = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(linked.join(smallest, "root").select("bits", "root", "component_id"), "bits")


def near_duplicate_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                             max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex), component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits; ``kept`` marks
    the document that stands for its component. Null and empty texts have the
    fingerprint zero and link like any other. Repeated rows and repeated ids give
    a row each; a null doc_id never becomes a component_id unless its component
    has no other. Other columns are ignored, and an empty table gives no rows.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, that with the smallest doc_id.

    Of several texts under that id one stays, and of repeated rows one.
    """
    # Plain columns without nulls, so that the rows are dealt out once for the join and for what follows.
    key = ["id", "no_id", "content"]
    known = lambda doc_id: [F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("no_id")]
    kept = (_grouped(docs, shingle_words, max_distance).where("doc_id <=> component_id")
            .groupBy("root").agg(F.min(F.struct("doc_id", "content")).alias("of"))
            .select(*known(F.col("of.doc_id")), "of.content").distinct())
    rows = docs.select(F.struct("*").alias("row"), *known(F.col("doc_id").cast("long")),
                       F.xxhash64(F.col("text").cast("string")).alias("content"))
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")


def document_fingerprint_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_documents(read_table(spark, sf_dir, "documents"))
