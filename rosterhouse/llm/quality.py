"""Quality scores of documents from a kernel classifier over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored
from rosterhouse.llm.sums import matrix, summed_matrix
from rosterhouse.sources.tables import read_table

# Documents with crc32(doc_id) mod FOLDS = 0 are held out, those with 1 calibrate, the rest fit.
FOLDS = 5
THRESHOLD = 0.3
# Filtering learns from at most this many labels, so that only their documents are measured twice.
FILTER_LABELS = 50_000

FEATURES = 256
# Width of the Gaussian kernel in standard deviations of all statistics together.
KERNEL_WIDTH = 1.0
RIDGE = 1e-4
SEED = 7

STATISTICS = ("words (log)", "word length", "distinct words", "words like the one before", "capitals",
              "digits", "symbols", "separators", "exclamation marks", "sentence marks", "sentences per line",
              "lines that end a sentence", "characters beyond ASCII", "most frequent word")
_BYTES = np.arange(256)
_CLASSES = {name: np.isin(_BYTES, np.frombuffer(chars, np.uint8)) for name, chars in {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz", "digits": b"0123456789",
    "symbols": b"#*$%&<>@^~=+_{}[]\\", "separators": b"|", "exclamations": b"!", "marks": b".,;:?"}.items()}
_CLASSES["beyond"] = _BYTES >= 192


def statistics(text: bytes | None) -> np.ndarray:
    """The statistics named above of one whole text; all 0 for null and empty texts."""
    words = (text or b"").split()
    if not words:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    of = {name: int(counts[chosen].sum()) for name, chosen in _CLASSES.items()}
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    n, chars = len(words), sum(map(len, words))
    lines = [line for line in map(bytes.rstrip, text.split(b"\n")) if line]
    return np.array([
        np.log1p(n), chars / n, len(known) / n ** 0.9, np.count_nonzero(ids[1:] == ids[:-1]) / n,
        of["capitals"] / max(1, of["capitals"] + of["small"]), of["digits"] / chars, np.sqrt(of["symbols"] / chars),
        np.sqrt(of["separators"] / n), np.sqrt(of["exclamations"] / n), of["marks"] / n,
        np.log1p(text.count(b".") / len(lines)), sum(line[-1:] in b".?!:;\"'" for line in lines) / len(lines),
        of["beyond"] / chars, np.bincount(ids).max() / n])


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column(1).cast(pa.large_binary())]
            yield pa.record_batch([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, stats array<double>")


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS


@dataclass
class QualityModel:
    """Ridge scores over random Fourier features, mapped to probabilities by a rising curve."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """cos(w x + b) with normal w and uniform b, whose products approach a Gaussian kernel; and a 1."""
        draw = np.random.default_rng(SEED)
        width = KERNEL_WIDTH * np.sqrt(len(STATISTICS))
        w = draw.normal(size=(len(STATISTICS), FEATURES)) / width
        b = draw.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.center) / self.scale, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ w + b), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for better texts; 0.5 for all if there was nothing to learn from."""
        if self.weights is None:
            return np.full(len(stats), 0.5)
        return np.clip(np.interp(self.raw(stats), *self.curve) if self.curve else self.raw(stats), 0, 1)


def rising_curve(at: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the rising steps nearest to good / n, as points to interpolate between."""
    blocks: list[list[float]] = []
    for x, g, m in zip(at, good, n):
        blocks.append([x * m, g, m])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(labelled: DataFrame) -> QualityModel:
    """Fits a model on (stats, quality, fold); held-out rows are left out.

    The normal equations are summed over the partitions, so the number of labels
    has no bound. Scores of the calibration fold are counted in steps of 0.002.
    """
    width = len(STATISTICS)
    rows = labelled.where("quality IS NOT NULL AND fold > 0").withColumn("quality", F.col("quality").cast("double"))
    moments = rows.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(width), np.ones(width))
    scale = np.array(moments[width:])
    model = QualityModel(np.array(moments[:width]), np.where(scale > 1e-9, scale, 1.0))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z = model.features(matrix(batch.column(0), width))
        return z.T @ np.column_stack([z, batch.column(1).to_numpy()])

    fitting = rows.where("fold > 1").select("stats", "quality")
    sums = summed_matrix(fitting, equations, FEATURES + 1, FEATURES + 2)
    if not sums[-1, -2]:
        return model
    penalty = np.diag([RIDGE * sums[-1, -2]] * FEATURES + [1e-9])
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(np.clip(model.raw(matrix(batch.column(0), width)), -1, 2) * 500).astype(np.int32)
            yield pa.record_batch([pa.array(steps), batch.column(1)], names=["step", "quality"])

    seen = (rows.where("fold = 1").select("stats", "quality").mapInArrow(scored, "step int, quality double")
                .groupBy("step").agg(F.sum("quality"), F.count(F.lit(1))).orderBy("step").collect())
    if seen:
        at, good, n = np.array(seen, dtype=float).T
        model.curve = rising_curve(at / 500, good, n)
    return model


def learn(found: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits a model on the statistics of the documents that ``labels`` (doc_id, quality) covers."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality"))
    return fit(found.join(known, "doc_id").select("stats", "quality", fold(F.col("doc_id")).alias("fold")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of at least 0.3, with all their columns.

    The model learns from up to 50,000 of the ``labels`` (doc_id, quality), drawn by a
    hash of the id. Null and empty texts are scored like any other, and repeated rows each time.
    """
    text = docs.columns.index("text")
    some = stored(labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "quality")
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FILTER_LABELS), "labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = texts.join(F.broadcast(some.select("doc_id").distinct()), "doc_id", "left_semi")
    model = learn(stored(with_statistics(chosen), "document-statistics"), some)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = np.array([statistics(t.as_py()) for t in batch.column(text).cast(pa.large_binary())])
                yield batch.filter(pa.array(model.score(stats) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 if the score is at least 0.3).

    The model learns from ``labels`` (doc_id, quality) outside the held-out fold.
    Only the text is scored. Null and empty texts get a score like any other; rows
    with a null doc_id are scored and never learned from.
    """
    found = stored(with_statistics(docs), "document-statistics")
    model = learn(found, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(model.score(matrix(batch.column(1), len(STATISTICS))))
            yield pa.record_batch([batch.column(0), score], names=["doc_id", "score"])

    return found.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
