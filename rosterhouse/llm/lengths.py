"""Token totals of a corpus for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored
from rosterhouse.llm.tokens import read_ranks, token_counts
from rosterhouse.sources.tables import read_table

# Lengths are summed in runs of this many before the runs are.
RUN = 1024


def length_report(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, in answer to every context limit.

    ``lengths`` has a column ``n_tokens``. For a limit of ``n_tokens`` tokens the row gives:
    documents of exactly that length; ``longer_documents`` that the limit cuts;
    ``total_tokens`` of the whole corpus; ``truncated_tokens`` that are left when
    every document is cut at the limit; ``quantile``, the share of documents that
    fit. A limit between two lengths keeps the row of the shorter one, plus
    ``longer_documents`` for each token above it. Nulls are ignored, and no
    documents give no rows.
    """
    # Stored, as both sums below read it and the documents should be encoded once.
    histogram = stored(lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")),
                       "token-lengths")
    counts = (histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
                       .withColumn("run", F.floor(F.col("n_tokens") / RUN)))
    # Sums over all longer documents: those of later runs, then those later in the same run.
    later = Window.orderBy(F.col("run").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.col("run").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = counts.groupBy("run").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "run", *[F.coalesce(F.sum(x).over(later), F.lit(0)).alias(f"later_{x}") for x in "dt"],
        *[F.sum(x).over(everything).alias(f"all_{x}") for x in "dt"])
    in_run = Window.partitionBy("run").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(in_run), F.lit(0)) + F.col("later_d")
    longer_tokens = F.coalesce(F.sum("tokens").over(in_run), F.lit(0)) + F.col("later_t")
    return (counts.join(runs, "run")
                  .select("n_tokens", "documents", longer.alias("longer_documents"), F.col("all_t").alias("total_tokens"),
                          "all_d", longer_tokens.alias("longer_tokens"))
                  .select("n_tokens", "documents", "longer_documents", "total_tokens",
                          (F.col("total_tokens") - F.col("longer_tokens")
                           + F.col("longer_documents") * F.col("n_tokens")).alias("truncated_tokens"),
                          (1 - F.col("longer_documents") / F.col("all_d")).alias("quantile")))


def document_length_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals and quantiles of all documents for every context limit."""
    return length_report(token_counts(read_table(spark, sf_dir, "documents"), read_ranks()))
