"""Relational building blocks shared by the warehouse jobs.

Lookups and dimensions are broadcast only after their size has been
measured; larger ones fall back to a shuffled join, where adaptive query
execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.config import BROADCAST_ROW_LIMIT


def materialize(df: DataFrame) -> DataFrame:
    """Computes a small intermediate result once and keeps it for reuse.

    Meant for aggregates (statistics, dimension members) that several later
    steps read; a lost block is recomputed from its lineage. Large stage
    outputs are written as tables instead.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def small_lookup(df: DataFrame, local_limit: int = 100_000,
                 max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, int]:
    """A small aggregate ready to join, with its row count.

    The aggregate is computed once. Up to ``local_limit`` rows it is brought
    into the plan as a local relation and broadcast, so nothing stays cached
    between jobs; up to ``max_rows`` it stays cached and is broadcast; beyond
    that it stays cached and joins by shuffle.
    """
    # One job fetches at most local_limit + 1 rows, enough to tell a small result.
    head = df.limit(local_limit + 1).collect()
    if len(head) <= local_limit:
        return F.broadcast(df.sparkSession.createDataFrame(head, df.schema)), len(head)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    return (F.broadcast(kept) if n <= max_rows else kept), n


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                    rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    ``df`` should be cheap to count (materialized or small); pass ``rows`` when
    the count is already known.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def lookup_left(df: DataFrame, lookup: DataFrame, keys: Sequence[str] | str,
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left equi-join; NULL keys never match."""
    return df.join(sized_broadcast(lookup, max_rows), keys, "left")


def scalar(df: DataFrame, column: str):
    """The single value of a one-row aggregate, for use as a literal."""
    row = df.select(column).first()
    return None if row is None else row[0]


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 keep_null_keys: bool = True) -> DataFrame:
    """Child rows whose key has no parent row; NULL keys count unless excluded."""
    if not keep_null_keys:
        child = child.where(F.col(child_key).isNotNull())
    p = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return child.join(sized_broadcast(p), F.col(child_key) == F.col("_parent_key"), "left_anti")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The top row of each key group under ``order`` (like SQL ``DISTINCT ON``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def surrogate_keys(members: DataFrame, order: Sequence[str], key: str,
                   single_task_limit: int = BROADCAST_ROW_LIMIT,
                   rows: int | None = None) -> DataFrame:
    """Numbers the rows 1..n in ascending (binary, NULLs first) order of ``order``.

    Small member sets are numbered by one window; larger ones are range
    partitioned, numbered within each partition and shifted by the counts of
    the partitions before them, so no task holds more than its range.
    """
    n = members.count() if rows is None else rows
    if n <= single_task_limit:
        w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return members.withColumn(key, F.row_number().over(w).cast("int"))
    ranged = (members.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
                     .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)  # pins the partition ids the offsets refer to
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    local = Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                  .withColumn(key, (F.row_number().over(local) + F.col("_offset")).cast("int"))
                  .drop("_part", "_offset"))


def share_of_total(df: DataFrame, value: str, name: str,
                   within: Sequence[str] = ()) -> DataFrame:
    """Adds value * 100 / total of value (over all rows or per ``within`` group).

    Meant for aggregated results, whose rows are few.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(*within))
    return df.withColumn(
        name, F.col(value).cast("double") * F.lit(100.0) / F.nullif(total.cast("double"), F.lit(0.0)))


def pivot_count(df: DataFrame, row: str, col: str, values: Sequence[str],
                count_name: str = "count") -> DataFrame:
    """Long-format two-way counts for every row label and listed column value, 0 when empty."""
    wide = df.groupBy(row).pivot(col, list(values)).count().fillna(0, subset=list(values))
    if not values:
        return wide.select(row).withColumn(col, F.lit(None).cast("string")).withColumn(
            count_name, F.lit(0).cast("long")).where(F.lit(False))
    return wide.unpivot([row], list(values), col, count_name).withColumn(
        count_name, F.col(count_name).cast("long"))


def order_by_categories(df: DataFrame, col: str, order: DataFrame, order_col: str = "code",
                        position_col: str = "position") -> DataFrame:
    """Rows of ``df`` whose ``col`` is a listed category, with the category's position.

    Listed categories without rows are kept with NULL measures; unlisted labels
    are dropped. ``order`` is a small list (code, position).
    """
    listed = order.select(F.col(order_col).alias(col), F.col(position_col).alias("position"))
    return F.broadcast(listed).join(df, col, "left")


def sample_exact(df: DataFrame, n: int, seed: int, cols: Sequence[str],
                 chunk: int = 100_000, top_n_limit: int = 1_000_000) -> DataFrame:
    """Exactly min(n, rows) rows of ``df[cols]`` drawn uniformly without replacement.

    Rows are counted per distinct content first (map-side), each copy then
    gets the key hash(seed, content, copy number) and the n smallest keys win.
    Copies of one content are expanded in chunks spread over the cluster, so
    a value repeated by a third of the rows does not land in one task. The
    draw depends only on the seed and the multiset of rows, not on how they
    are partitioned. A sample of more than ``top_n_limit`` rows is cut from a
    range-partitioned numbering instead of an in-memory top-n buffer.
    """
    content = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                      for c in cols])
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    total = df.count()
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / chunk))))
    chunks = chunks.withColumn("_start", F.col("_chunk") * chunk).drop("_chunk")
    spread = chunks.repartition(F.xxhash64(F.lit(seed), content, F.col("_start")))
    copies = spread.withColumn(
        "_copy", F.explode(F.sequence(F.col("_start") + 1, F.least(F.col("_start") + chunk, F.col("_c")))))
    if total <= n:
        return copies.select(*cols)
    keyed = copies.withColumn("_h", F.xxhash64(F.lit(seed), content, F.col("_copy")))
    if n <= top_n_limit:
        return keyed.orderBy("_h", *cols, "_copy").limit(n).select(*cols)
    ranked = surrogate_keys(keyed, ["_h", *cols, "_copy"], "_rank", single_task_limit=0, rows=total)
    return ranked.where(F.col("_rank") <= n).select(*cols)
