"""Profiling of the raw layer: the tables behind the exploratory charts.

Each profile is one or two aggregates over the raw rows; only small results
reach the driver, and quantiles use the exact histogram method of
:mod:`rosterhouse.functions.quantiles`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterhouse.config import (
    AGE_OVER_EXPERIENCE, JOB_LEVEL_LIST, RATING_LIST, SAMPLE_SEED, SAMPLE_SIZE, SNAPSHOT_DATE,
)
from rosterhouse.functions.columns import count_where, mean, parse_date, pct, tenure_years
from rosterhouse.functions.quantiles import (
    SINGLE_TASK_VALUES, exact_quantiles, interpolate, quantile_aggs, ranked_histogram,
    value_histogram,
)
from rosterhouse.operators.relational import pivot_count, sample_exact, share_of_total

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def one_row(values: Mapping[str, Column], df: DataFrame) -> DataFrame:
    return df.agg(*[v.alias(k) for k, v in values.items()])


def profile_schema(df: DataFrame) -> DataFrame:
    """Position, name, Spark type, non-NULL count and row count of every column."""
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string")
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(c) for c in df.columns])
    long = counts.unpivot(["_rows"], df.columns, "column_name", "non_null")
    return (F.broadcast(meta).join(long, "column_name")
              .select("position", "column_name", "data_type",
                      F.col("non_null").cast("long"), F.col("_rows").cast("long").alias("rows"))
              .orderBy("position"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column, 2 decimals."""
    cols = list(cols or numeric_columns(df))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("s")).select("s.column_name", "s.value")
    quarts = exact_quantiles(stacked, "value", {"q25": 0.25, "median": 0.5, "q75": 0.75},
                             ["column_name"], single_task_values=SINGLE_TASK_VALUES)
    # Moments need no shuffle: one row of aggregates, exact means where the column is a decimal.
    v = {c: F.col(c).cast("double") for c in cols}
    moments = one_row({c: F.struct(mean(c).alias("mean"), F.stddev_samp(v[c]).alias("std"), F.min(v[c]).alias("min"),
                                   F.max(v[c]).alias("max")) for c in cols}, df).unpivot([], cols, "column_name", "m")
    moments = moments.select("column_name", "m.*")
    order = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "ord int, column_name string")

    def r2(c: str) -> Column:
        return F.bround(F.col(c), 2)

    return (F.broadcast(order).join(moments, "column_name", "left").join(quarts, "column_name", "left")
              .select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
                      r2("mean").alias("mean"), r2("std").alias("std"), r2("min").alias("min"),
                      r2("q25").alias("q25"), r2("median").alias("median"), r2("q75").alias("q75"),
                      r2("max").alias("max"), "ord")
              .orderBy("ord").drop("ord"))


def missing_profile(df: DataFrame) -> DataFrame:
    """% NULL per column, columns with any NULL only, largest first then by position."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(["_rows"], cols, "column_name", "_nulls")
    order = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)],
                                            "ord int, column_name string")
    return (long.where(F.col("_nulls") > 0)
                .join(F.broadcast(order), "column_name")
                .select("column_name", pct("_nulls", "_rows").alias("missing_pct"), "ord")
                .orderBy(F.col("missing_pct").desc(), "ord").drop("ord"))


def combine_scalars(parts: Mapping[str, DataFrame]) -> DataFrame:
    """One row from several one-row results (each with a column ``value``)."""
    stacked = None
    for name, part in parts.items():
        p = part.select(F.lit(name).alias("_name"), F.col("value").cast("long").alias("value"))
        stacked = p if stacked is None else stacked.unionByName(p)
    return stacked.groupBy().agg(*[F.max(F.when(F.col("_name") == n, F.col("value"))).alias(n)
                                   for n in parts])


def duplicate_profile(df: DataFrame, key: str = "employee_id") -> DataFrame:
    """Surplus copies of whole rows and of ids; NULL equals NULL in both."""
    parts = {
        "rows": df.agg(F.count(F.lit(1)).alias("value")),
        "distinct_rows": df.distinct().agg(F.count(F.lit(1)).alias("value")),
        "distinct_ids": df.select(key).distinct().agg(F.count(F.lit(1)).alias("value")),
    }
    row = combine_scalars(parts)
    return row.select(F.col("rows").cast("long"),
                      (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
                      (F.col("rows") - F.col("distinct_ids")).cast("long").alias("duplicate_ids"))


def value_counts(df: DataFrame, col: str, name: str = "headcount") -> DataFrame:
    """Rows per non-NULL label, smallest first, ties by label."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
              .orderBy(F.col(name).asc(), F.col(col).asc()))


def code_list(codes: DataFrame, list_name: str) -> DataFrame:
    return (codes.where(F.col("list_name") == list_name)
                 .select("code", "position", "score").dropDuplicates(["code"]))


def level_pyramid(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows and share of all rows per listed job level, in list order (Director first).

    The denominator counts every row, NULL and unlisted levels included.
    """
    counts = (df.groupBy("job_level").agg(F.count(F.lit(1)).alias("headcount"))
                .withColumn("_total", F.sum("headcount").over(Window.partitionBy())))
    levels = code_list(codes, JOB_LEVEL_LIST).select(F.col("code").alias("job_level"), "position")
    return (F.broadcast(levels).join(counts, "job_level", "left")
              .select("job_level", "position", F.col("headcount").cast("long"),
                      F.bround(pct("headcount", "_total"), 1).alias("pct"))
              .orderBy("position"))


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins between min and max; the last bin holds the maximum.

    Bin i covers [lower, upper) with lower = lo + (i - 1)(hi - lo)/bins; the range
    is widened by 0.5 each way when all values are equal. Empty bins count 0.
    """
    v = F.col(col).cast("double")
    bounds = values.where(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = F.lit(hi - lo)

    def lower(b: Column) -> Column:
        return F.lit(lo) + (b - 1).cast("double") * width / F.lit(float(bins))

    def upper(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * width / F.lit(float(bins))

    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / width * F.lit(float(bins))) + 1,
                               F.lit(1)), F.lit(bins)).cast("int")
    # Settle values sitting on a rounded edge with the same edge formula the bins use.
    b = F.when(v < lower(guess), guess - 1).when(
        (v >= upper(guess)) & (guess < F.lit(bins)), guess + 1).otherwise(guess)
    counts = (values.where(v.isNotNull()).select(F.greatest(F.least(b, F.lit(bins)), F.lit(1)).alias("bin"))
                    .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
                    .select("bin", lower(F.col("bin")).alias("lower"), upper(F.col("bin")).alias("upper"),
                            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
                    .orderBy("bin"))


def raw_tenure(df: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> Column:
    return tenure_years(parse_date("hire_date"), as_of)


def valid_tenure(df: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Tenure in years of rows with a date and tenure >= 0, as column ``tenure``."""
    t = raw_tenure(df, as_of)
    return df.select("*", t.cast("double").alias("tenure")).where(F.col("tenure") >= 0)


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per group.

    Works on the (group, value) histogram, so rows that repeat a value cost
    nothing beyond their count.
    """
    ranked = ranked_histogram(value_histogram(df.where(F.col(group).isNotNull()), value, [group]),
                              [group])
    quarts = interpolate(ranked.groupBy(group).agg(*quantile_aggs(QUARTILES)), QUARTILES)
    fences = quarts.select(group, "n", "q1", "median", "q3",
                           (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                           (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    v = F.col("_v").cast("double")
    whiskers = ranked.join(fences, group).groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col("_c"))),
                   F.lit(0)).cast("long").alias("outliers"))
    return whiskers.select(group, F.col("n").cast("long"), "q1", "median", "q3",
                           "lower_whisker", "upper_whisker", "outliers")


def rank_by_median(box: DataFrame, group: str) -> DataFrame:
    w = Window.orderBy(F.col("median").asc(), F.col(group).asc())
    return box.withColumn("order_rank", F.row_number().over(w).cast("int")).orderBy("order_rank")


def date_span(df: DataFrame, col: str = "hire_date") -> DataFrame:
    d = parse_date(col)
    return df.agg(F.min(d).alias("first_hire"), F.max(d).alias("last_hire")).select(
        "first_hire", "last_hire",
        (F.year("last_hire") - F.year("first_hire")).cast("int").alias("span_years"))


def hires_per_year(df: DataFrame, col: str = "hire_date") -> DataFrame:
    d = parse_date(col)
    return (df.where(d.isNotNull()).groupBy(F.year(d).alias("hire_year"))
              .agg(F.count(F.lit(1)).alias("hires")).orderBy("hire_year"))


def hiring_heatmap(df: DataFrame, col: str = "hire_date") -> DataFrame:
    """Hires per (year, month) for every year with hires and every month, zero-filled."""
    d = parse_date(col)
    counts = (df.where(d.isNotNull())
                .groupBy(F.year(d).alias("hire_year"), F.month(d).alias("month"))
                .agg(F.count(F.lit(1)).alias("hires")))
    grid = (counts.select("hire_year").distinct()
                  .select("hire_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    return (grid.join(counts, ["hire_year", "month"], "left")
                .select("hire_year", "month", F.coalesce("hires", F.lit(0)).cast("long").alias("hires"))
                .orderBy("hire_year", "month"))


def rating_distribution(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per listed rating in list order; share of the listed total, 1 decimal."""
    counts = (df.where(F.col("performance_rating").isNotNull())
                .groupBy("performance_rating").agg(F.count(F.lit(1)).alias("count")))
    ratings = code_list(codes, RATING_LIST).select(F.col("code").alias("performance_rating"), "position")
    joined = F.broadcast(ratings).join(counts, "performance_rating", "left")
    total = F.sum("count").over(Window.partitionBy())
    return (joined.select("performance_rating", "position", F.col("count").cast("long"),
                          F.bround(pct("count", total), 1).alias("pct"))
                  .orderBy("position"))


def rating_mix(df: DataFrame, codes: DataFrame, by: str = "department") -> DataFrame:
    """Share of each listed rating within each group; every group sums to 100."""
    listed = [r["code"] for r in code_list(codes, RATING_LIST).orderBy("position").collect()]
    rows = df.where(F.col(by).isNotNull() & F.col("performance_rating").isin(listed))
    long = pivot_count(rows, by, "performance_rating", listed)
    return (share_of_total(long, "count", "pct", [by])
              .select(by, "performance_rating", "count", "pct").orderBy(by, "performance_rating"))


def violations_by_group(df: DataFrame, predicate: Column, by: str = "department") -> DataFrame:
    """Violating rows per non-NULL group, most first, with the overall total on each row."""
    counts = (df.where(F.coalesce(predicate, F.lit(False)))
                .groupBy(by).agg(F.count(F.lit(1)).alias("violations")))
    total = F.sum("violations").over(Window.partitionBy())
    return (counts.withColumn("total_violations", total.cast("long"))
                  .where(F.col(by).isNotNull())
                  .orderBy(F.col("violations").desc(), F.col(by).asc()))


def raw_age_rule_broken() -> Column:
    """Age below raw experience plus 22 (negative experience included)."""
    return F.col("age") < F.col("experience_years") + F.lit(AGE_OVER_EXPERIENCE)


def violation_sample(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of (id, experience, age) with the age-rule flag."""
    sample = sample_exact(df, n, seed, ["employee_id", "experience_years", "age"])
    return sample.select("employee_id", "experience_years", "age",
                         F.coalesce(raw_age_rule_broken(), F.lit(False)).alias("violates"))


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """The first n rows ordered by every column ascending, NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)


def key_findings(df: DataFrame) -> DataFrame:
    """Size, distinct ids/departments/levels, median valid salary and three defects."""
    n = F.count(F.lit(1))
    agg = df.agg(
        n.cast("double").alias("Total Records"),
        F.count_distinct("employee_id").cast("double").alias("Unique Employees"),
        F.count_distinct("department").cast("double").alias("Departments"),
        F.count_distinct("job_level").cast("double").alias("Job Levels"),
        count_where(F.col("salary") <= 0).cast("double").alias("Negative Salaries"),
        count_where(raw_age_rule_broken()).cast("double").alias("Age/Exp Violations"),
        F.count_if(F.col("performance_rating").isNull()).cast("double").alias("Missing Performance_Rating"),
        n.alias("_rows"),
    )
    defects = ["Negative Salaries", "Age/Exp Violations", "Missing Performance_Rating"]
    plain = ["Total Records", "Unique Employees", "Departments", "Job Levels"]
    long = agg.unpivot(["_rows"], plain + defects, "metric", "value")
    long = long.select("metric", "value",
                       F.when(F.col("metric").isin(defects), pct("value", "_rows")).alias("pct"))
    median = exact_quantiles(df.where(F.col("salary") > 0), F.col("salary").cast("double"),
                             {"m": 0.5}, single_task_values=SINGLE_TASK_VALUES)
    median = median.select(F.lit("Median Salary (valid)").alias("metric"), F.col("m").alias("value"),
                           F.lit(None).cast("double").alias("pct"))
    order = {m: i for i, m in enumerate(plain + ["Median Salary (valid)"] + defects)}
    out = long.unionByName(median)
    ord_col = F.lit(None)
    for m, i in order.items():
        ord_col = F.when(F.col("metric") == m, F.lit(i)).otherwise(ord_col)
    return out.withColumn("_o", ord_col).orderBy("_o").drop("_o")


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct counts with text min and max for every column of every table.

    Min and max are taken on the typed values, so numbers and dates order by
    value, and are printed afterwards. Distinct counts compare typed values too
    and have an aggregation of their own: next to the text extremes it could not
    run as a hash aggregation.
    """
    plain = None
    distinct = None
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.min(F.col(c)).cast("string").alias(f"{c}__min"),
                     F.max(F.col(c)).cast("string").alias(f"{c}__max")]
        wide = df.agg(*aggs)
        structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ord"),
                            F.col(f"{c}__nulls").cast("long").alias("null_count"),
                            F.col(f"{c}__min").alias("min_value"),
                            F.col(f"{c}__max").alias("max_value")) for i, c in enumerate(cols)]
        part = wide.select(F.lit(name).alias("table_name"), F.col("_rows").cast("long").alias("row_count"),
                           F.explode(F.array(*structs)).alias("s")).select(
            "table_name", "s.column_name", "row_count", "s.null_count", "s.min_value",
            "s.max_value", "s.ord")
        plain = part if plain is None else plain.unionByName(part)
        counts = (df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
                    .unpivot([], cols, "column_name", "distinct_count")
                    .withColumn("table_name", F.lit(name)))
        distinct = counts if distinct is None else distinct.unionByName(counts)
    return (plain.join(distinct, ["table_name", "column_name"])
                 .select("table_name", "column_name", "row_count", "null_count", "distinct_count",
                         "min_value", "max_value", "ord")
                 .orderBy("table_name", "ord").drop("ord"))


def raw_quantiles(df: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Median age, quartiles of valid tenure and median valid salary, in one row.

    The three value sets are stacked and share one histogram job.
    """
    tenure = raw_tenure(df, as_of).cast("double")
    parts = [
        F.when(F.col("age").isNotNull(), F.struct(F.lit("age").alias("metric"),
                                                  F.col("age").cast("double").alias("value"))),
        F.when(tenure >= 0, F.struct(F.lit("tenure").alias("metric"), tenure.alias("value"))),
        F.when(F.col("salary") > 0, F.struct(F.lit("salary").alias("metric"),
                                             F.col("salary").cast("double").alias("value"))),
    ]
    stacked = (df.select(F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("s"))
                 .select("s.metric", "s.value"))
    q = exact_quantiles(stacked, "value", QUARTILES, ["metric"], single_task_values=SINGLE_TASK_VALUES)

    def pick(metric: str, col: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(col)))

    return q.groupBy().agg(
        pick("age", "median").alias("median_age"),
        pick("tenure", "q1").alias("tenure_q1"),
        pick("tenure", "median").alias("tenure_median"),
        pick("tenure", "q3").alias("tenure_q3"),
        pick("salary", "median").alias("median_valid_salary"),
    )


def box_by_listed_level(df: DataFrame, value: str, codes: DataFrame) -> DataFrame:
    """Box statistics per listed job level, ranked by seniority (the reverse of list order)."""
    levels = code_list(codes, JOB_LEVEL_LIST).select(F.col("code").alias("job_level"), "position")
    listed = df.join(F.broadcast(levels.select("job_level")), "job_level", "left_semi")
    box = box_stats(listed, value, "job_level").join(F.broadcast(levels), "job_level")
    w = Window.orderBy(F.col("position").desc())
    return (box.withColumn("order_rank", F.row_number().over(w).cast("int"))
               .drop("position").orderBy("order_rank"))
