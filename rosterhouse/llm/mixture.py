"""Mixing a corpus from its sources towards target weights.

The words that the mix takes from each source are dealt out in equal blocks by
Sainte-Laguë apportionment, first to the sources and then to the shards of each
source. Every shard then takes its quota from its documents in seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored
from rosterhouse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix over words of the corpus, and how often a document may be taken.
VOLUME = 1.5
MAX_REPEATS = 2
# Words of one block: quotas are whole blocks, so a source misses its target by about half of one.
BLOCK_WORDS = 16
# Words of one shard; a source is split into at most MAX_SHARDS.
SHARD_WORDS = 131_072
MAX_SHARDS = 4096
SEED = 42


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``, the words to take from each source, to (source, source_size).

    All sources share ``volume`` times the corpus by weight. None gets more than
    ``max_repeats`` times its size; what it leaves goes to the others by weight.
    That is one common level of words per weight: sorted by the level at which
    each source is full, the sources before the first that stays below it are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everyone = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    full = (sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
                   .withColumn("most", F.col("source_size") * float(max_repeats))
                   .withColumn("full_at", F.col("most") / F.col("weight")))
    before = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * float(volume) - before) / rest
    return (full.withColumn("level", level)
                .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone))
                .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
                .select(*sources.columns, "target"))


def apportion(items: DataFrame, group: Sequence[str], order: Sequence[Column], votes: str, seats: str) -> DataFrame:
    """Adds ``blocks``: ``seats`` dealt to the items of each group by the quotients votes / 1, 3, 5, …

    The highest quotients win, ties go by ``order``. An item's exact share is off
    from its seats by at most one and its part of the number of items, so only
    quotients that near need to be ranked; all seats below are sure.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) * F.col(seats) / F.sum(votes).over(whole)
    near = F.ceil(F.col("_share") * F.count(F.lit(1)).over(whole) / F.col(seats)) + 1
    open_items = (items.withColumn("_share", F.when(F.sum(votes).over(whole) > 0, share))
                       .withColumn("_near", F.when((F.col(seats) > 0) & F.col("_share").isNotNull(), near))
                       .withColumn("_sure", F.greatest(F.lit(0), F.round("_share").cast("long") - F.col("_near")))
                       .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole)))
    ranked = Window.partitionBy(*group).orderBy(F.col("_quotient").desc(), *order, "_seat")
    kept = list(items.columns)
    return (open_items.withColumn("_seat", F.explode_outer(F.when(F.col("_near").isNotNull(), F.sequence(
                F.col("_sure") + 1, F.round("_share").cast("long") + F.col("_near") + 1))))
            .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
            .withColumn("_won", (F.row_number().over(ranked) <= F.col("_open")) & (F.col("_quotient") > 0))
            .groupBy(*kept)
            .agg((F.coalesce(F.max("_sure"), F.lit(0)) + F.count(F.when(F.col("_won"), 1))).alias("blocks")))


def with_shares(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """What the mix takes of every document.

    Returns (row, size, source_size, target, copies, part): ``row`` is the document
    with all its columns, ``copies`` how often it is taken whole and ``part`` the
    words taken from its start once more. Within a source, documents come in the
    order of a seeded hash of their doc_id, so a rerun takes the same words. Rows
    that share a doc_id (also null) share one place in that order. A null source is
    a source of its own, the last; null and empty texts have no words.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                       F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)).alias("place"),
                       word_count(F.col("text").cast("string")).alias("size"))
    places = stored(rows.groupBy("source", "place").agg(F.sum("size").alias("words")), "mixture")

    sources = source_targets(places.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, volume, max_repeats)
    everything = Window.partitionBy(F.lit(0))
    sources = apportion(sources.withColumn("_blocks", F.round(F.sum("target").over(everything) / BLOCK_WORDS).cast("long"))
                               .withColumn("_all", F.lit(0)),
                        ["_all"], [F.col("source").asc_nulls_last()], "target", "_blocks")
    sources = stored(sources.select(
        F.col("source").alias("name"), "source_size", "target", F.col("blocks").alias("source_blocks"),
        F.greatest(F.lit(1), F.least(F.lit(MAX_SHARDS), F.ceil(F.col("source_size") / SHARD_WORDS))).alias("shards")),
        "mixture")

    def sharded(df: DataFrame) -> DataFrame:
        # The shard comes from other bits than the order within it.
        return df.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
            "shard", F.pmod(F.xxhash64("place"), "shards"))

    placed = sharded(places)
    quotas = apportion(placed.groupBy("name", "source_blocks", "shard").agg(F.sum("words").alias("shard_size")),
                       ["name"], [F.col("shard")], "shard_size", "source_blocks")
    quota = F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    quotas = (quotas.withColumn("quota", quota).withColumn("passes", passes)
                    .select(F.col("name").alias("of_name"), F.col("shard").alias("of_shard"), "passes",
                            (F.col("quota") - F.col("passes") * F.col("shard_size")).alias("rest")))
    reached = F.sum("words").over(Window.partitionBy("name", "shard").orderBy("place"))
    same_shard = F.col("name").eqNullSafe(F.col("of_name")) & (F.col("shard") == F.col("of_shard"))
    # Of each shard, the place where the last pass ends and how many words it takes there.
    ends = (placed.select("name", "shard", "place", "words", reached.alias("reached"))
                  .join(quotas, same_shard)
                  .groupBy("of_name", "of_shard", "passes")
                  .agg(F.min(F.when((F.col("rest") > 0) & (F.col("reached") >= F.col("rest")), F.struct(
                      "place", "words", (F.col("rest") - F.col("reached") + F.col("words")).alias("taken")))).alias("end")))
    ends = stored(ends, "mixture")

    before, at_end = F.col("place") < F.col("end.place"), F.col("place") == F.col("end.place")
    part = F.when(at_end, F.floor(F.col("size") * F.col("end.taken") / F.col("end.words"))).otherwise(0)
    whole = F.coalesce(before, F.lit(False)) | (F.col("part") == F.col("size")) & F.coalesce(at_end, F.lit(False))
    return (sharded(rows).join(ends, same_shard)
            .withColumn("part", F.coalesce(part, F.lit(0)).cast("long"))
            .withColumn("whole", whole)
            .select("row", "size", "source_size", "target",
                    (F.col("passes") + F.col("whole").cast("int")).cast("long").alias("copies"),
                    F.when(F.col("whole"), F.lit(0)).otherwise(F.col("part")).cast("long").alias("part")))


def document_shares(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and taken, all in words."""
    return with_shares(docs.select("doc_id", "text", "source"), **options).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space as it was."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, n), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a row for each time a document is taken.

    The last pass over a shard can end inside a document; that row holds its first words.
    """
    taken = with_shares(docs, **options).select("row", "part", F.explode(F.expr(
        "concat(array_repeat(true, int(copies)), if(part > 0, array(false), array()))")).alias("whole"))
    text = F.when(F.col("whole"), F.col("row.text")).otherwise(first_words(F.col("row.text"), F.col("part").cast("int")))
    return taken.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def corpus_mixture(spark, sf_dir: str) -> DataFrame:
    """What the mix takes of each document."""
    return document_shares(read_table(spark, sf_dir, "documents"))
