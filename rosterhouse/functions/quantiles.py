"""Exact, linearly interpolated quantiles that scale with the data.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory. Here the rows are first counted per (group, value) with map-side
partial aggregation, so only distinct values are shuffled, however many rows
repeat them. A running count over the sorted distinct values of each group
(a spillable sort, not a hash map) then locates the order statistics at
position (n - 1) * p, and the quantile interpolates between the two
neighbours, as SQL's ``percentile_cont`` and pandas' default do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.operators.relational import small_lookup
from rosterhouse.session import shared_dir


def value_histogram(df: DataFrame, value: str | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Rows per (groups..., value) for non-NULL values: columns groups, ``_v``, ``_c``."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.where(v.isNotNull())
              .groupBy(*groups, v.alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))


def with_ranks(hist: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``_cum`` (rows with a value up to this one) and ``_n`` (rows in the group)."""
    part = Window.partitionBy(*groups)
    running = part.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hist.withColumn("_cum", F.sum("_c").over(running))
                .withColumn("_n", F.sum("_c").over(part)))


def with_ranks_distributed(hist: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Same columns as :func:`with_ranks`, without sorting a whole group in one task.

    The histogram is range partitioned on (groups, value), so each task holds a
    contiguous slice of the sorted order; running counts are taken within each
    slice and shifted by the counts of the slices before it, which come from a
    table of one row per (group, slice).
    """
    keys = [*groups, "_v"]
    ranged = (hist.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
                  .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)  # pins the slice ids the offsets refer to
    totals = ranged.groupBy(*groups, "_part").agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_off", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
                     .withColumn("_n", F.sum("_pc").over(Window.partitionBy(*groups)))
                     .drop("_pc"))
    running = (Window.partitionBy("_part", *groups).orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # NULL is a group like any other, so the groups are matched null-safely.
    keys = [*groups, "_part"]
    offsets = offsets.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return (ranged.join(offsets, same).drop(*[f"_of_{k}" for k in keys])
                  .withColumn("_cum", F.sum("_c").over(running) + F.col("_off"))
                  .drop("_part", "_off"))


# Histograms with more distinct (group, value) pairs than this are ranked by slices.
SINGLE_TASK_VALUES = 2_000_000


def ranked_histogram(hist: DataFrame, groups: Sequence[str] = (), rows: int | None = None,
                     single_task_values: int = SINGLE_TASK_VALUES) -> DataFrame:
    """Ranks a histogram, by one window per group when it is small, by slices otherwise.

    A histogram of unknown size is stored before it is counted, so its rows are read once.
    """
    if rows is None:
        shared_dir(hist.sparkSession)
        hist = hist.checkpoint()
    n = hist.count() if rows is None else rows
    if n <= single_task_values:
        return with_ranks(hist, groups)
    return with_ranks_distributed(hist, groups)


def _covers(rank: Column) -> Column:
    # A distinct value holds the 0-based order statistics [_cum - _c, _cum - 1].
    return (F.col("_cum") - F.col("_c") <= rank) & (F.col("_cum") > rank)


def rough(value: Column) -> Column:
    """A step number that never falls as a positive value rises; a step spans 1.6 % of the value."""
    return F.floor(F.ln(value.cast("double")) * 64)


def median_histogram(df: DataFrame, value: str, steps: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The ranked values around each group's median, for positive values and non-NULL groups.

    ``steps`` is the histogram of :func:`rough` values. It tells in which steps the
    middle rows lie, so only the values of those steps are counted one by one.
    """
    merged = steps.groupBy(*groups, "_v").agg(F.sum("_c").alias("_c"))
    middle = (F.col("_n") - 1) / F.lit(2.0)
    wanted = with_ranks(merged, groups).where(_covers(F.floor(middle)) | _covers(F.ceil(middle))).select(
        *groups, F.col("_v").alias("_step"), (F.col("_cum") - F.col("_c")).alias("_below"), F.col("_n").alias("_total"))
    wanted, _ = small_lookup(wanted)
    near = df.select(*groups, F.col(value).alias("_v"), rough(F.col(value)).alias("_step")).join(wanted, [*groups, "_step"])
    hist = near.groupBy(*groups, "_step", "_below", "_total", "_v").agg(F.count(F.lit(1)).alias("_c"))
    return (ranked_histogram(hist, [*groups, "_step"])
            .withColumns({"_cum": F.col("_cum") + F.col("_below"), "_n": F.col("_total")}))


def quantile_aggs(probs: Mapping[str, float]) -> list[Column]:
    """Aggregates over a ranked histogram giving the neighbours of each quantile."""
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        aggs.append(F.max(F.when(_covers(F.floor(pos)), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(_covers(F.ceil(pos)), F.col("_v"))).alias(f"_{name}_hi"))
    return aggs


def interpolate(df: DataFrame, probs: Mapping[str, float]) -> DataFrame:
    """Turns the neighbour columns of ``quantile_aggs`` into the quantile values."""
    for name, p in probs.items():
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo = F.col(f"_{name}_lo").cast("double")
        hi = F.col(f"_{name}_hi").cast("double")
        df = df.withColumn(name, lo + (hi - lo) * frac)
    return df.drop(*[c for name in probs for c in (f"_{name}_lo", f"_{name}_hi")])


def exact_quantiles(df: DataFrame, value: str | Column, probs: Mapping[str, float],
                    groups: Sequence[str] = (), single_task_values: int | None = None) -> DataFrame:
    """Quantiles of ``value`` per group: columns groups, ``n`` and one per name in ``probs``.

    NULL values are ignored. Without groups the result has exactly one row, with
    NULL quantiles when there is no value. When ``single_task_values`` is given,
    the histogram is counted and ranked by slices if it is larger.
    """
    hist = value_histogram(df, value, groups)
    if single_task_values is None:
        ranked = with_ranks(hist, groups)
    else:
        ranked = ranked_histogram(hist, groups, single_task_values=single_task_values)
    return interpolate(ranked.groupBy(*groups).agg(*quantile_aggs(probs)), probs)
