"""Repair of the raw layer into the clean layer.

The repairs, applied in this order, each set an audit flag:

1. negative experience becomes 0 (``was_exp_corrected``);
2. a salary of 0 or less becomes the median positive raw salary of its
   (department, job level), or of all rows when the group has none or a key
   is NULL (``was_salary_corrected``);
3. an age below corrected experience + 22 is raised to it (``was_age_corrected``);
4. a missing rating becomes the department's most frequent raw rating, ties to
   the lowest label (``was_rating_imputed``).

A NULL input gives a NULL flag and no repair. ``was_corrected`` is the SQL OR
of the four flags and ``correction_count`` their sum. All statistics come from
the raw rows, repeats included. The statistics are small aggregates that are
computed once and joined to the rows; the employee rows themselves are never
shuffled by cleaning.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterhouse.config import AGE_OVER_EXPERIENCE, SNAPSHOT_DATE
from rosterhouse.functions.columns import parse_date_strict, tenure_years
from rosterhouse.functions.quantiles import (
    interpolate, median_histogram, quantile_aggs, rough, value_histogram,
)
from rosterhouse.operators.relational import (
    first_per_group, materialize, scalar, small_lookup,
)
from rosterhouse.schemas import CLEAN_COLUMNS

SALARY_GROUP = ("department", "job_level")


def clamp_min(df: DataFrame, col: str, floor: int, flag: str) -> DataFrame:
    """Values below ``floor`` become ``floor``; ``flag`` records which rows changed."""
    c = F.col(col)
    return df.withColumn(flag, c < floor).withColumn(col, F.when(c < floor, F.lit(floor)).otherwise(c))


def enforce_min_offset(df: DataFrame, col: str, base: str, offset: int, flag: str) -> DataFrame:
    """Values below ``base + offset`` are raised to it; NULL inputs are left alone."""
    c, least = F.col(col), F.col(base) + F.lit(offset)
    return df.withColumn(flag, c < least).withColumn(col, F.when(c < least, least).otherwise(c))


def positive_salary_steps(raw: DataFrame, value: str = "salary") -> DataFrame:
    """Rows per (department, job level, rough salary) among salaries above 0; NULL keys kept."""
    return value_histogram(raw.where(F.col(value) > 0), rough(F.col(value)), SALARY_GROUP)


def group_salary_medians(raw: DataFrame, value: str = "salary", steps: DataFrame | None = None) -> DataFrame:
    """Median positive salary per (department, job level) with both keys present."""
    steps = positive_salary_steps(raw, value) if steps is None else steps
    keyed = F.col("department").isNotNull() & F.col("job_level").isNotNull()
    ranked = median_histogram(raw.where(F.col(value) > 0), value, steps.where(keyed), SALARY_GROUP)
    medians = interpolate(ranked.groupBy(*SALARY_GROUP)
                          .agg(*quantile_aggs({"group_median": 0.5})), {"group_median": 0.5})
    return medians.select(*SALARY_GROUP, "group_median", F.col("n").alias("valid_rows"))


def global_salary_median(raw: DataFrame, value: str = "salary", steps: DataFrame | None = None) -> DataFrame:
    """One row: the median of all positive salaries (NULL if there are none)."""
    steps = positive_salary_steps(raw, value) if steps is None else steps
    ranked = median_histogram(raw.where(F.col(value) > 0), value, steps)
    return interpolate(ranked.groupBy().agg(*quantile_aggs({"global_median": 0.5})),
                       {"global_median": 0.5})


def department_rating_modes(raw: DataFrame) -> DataFrame:
    """Most frequent non-NULL rating per non-NULL department, ties to the lowest label."""
    counts = (raw.where(F.col("department").isNotNull() & F.col("performance_rating").isNotNull())
                 .groupBy("department", "performance_rating")
                 .agg(F.count(F.lit(1)).alias("mode_rows")))
    top = first_per_group(counts, ["department"],
                          [F.col("mode_rows").desc(), F.col("performance_rating").asc()])
    return top.select("department", F.col("performance_rating").alias("mode_rating"), "mode_rows")


@dataclass
class CleaningStats:
    """The raw statistics the repairs need, computed once per run."""

    group_medians: DataFrame
    global_median: float | None
    rating_modes: DataFrame


def cleaning_stats(raw: DataFrame) -> CleaningStats:
    """Computes and materializes the medians and modes; they are small."""
    def medians():
        steps = materialize(positive_salary_steps(raw))
        group, _ = small_lookup(group_salary_medians(raw, steps=steps))
        overall = scalar(global_salary_median(raw, steps=steps), "global_median")
        steps.unpersist()
        return group, overall

    # The salary medians and the rating modes are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        salary = pool.submit(medians)
        modes = pool.submit(lambda: small_lookup(department_rating_modes(raw))[0])
        group_medians, global_median = salary.result()
        return CleaningStats(group_medians=group_medians, global_median=global_median,
                             rating_modes=modes.result())


def impute_group_median(df: DataFrame, stats: CleaningStats, col: str = "salary",
                        flag: str = "was_salary_corrected") -> DataFrame:
    """Salary 0 or less becomes the group median, else the global median."""
    med = stats.group_medians.select(*SALARY_GROUP, "group_median")
    joined = df.join(med, list(SALARY_GROUP), "left")
    invalid = F.col(col) <= 0
    fallback = F.coalesce(F.col("group_median"), F.lit(stats.global_median).cast("double"))
    return (joined.withColumn(flag, invalid)
                  .withColumn(col, F.when(invalid, fallback).otherwise(F.col(col).cast("double")))
                  .drop("group_median"))


def impute_group_mode(df: DataFrame, stats: CleaningStats, col: str = "performance_rating",
                      flag: str = "was_rating_imputed") -> DataFrame:
    """Missing rating becomes the department's mode; the flag is set even without one."""
    modes = stats.rating_modes.select("department", "mode_rating")
    return (df.join(modes, "department", "left")
              .withColumn(flag, F.col(col).isNull())
              .withColumn(col, F.coalesce(F.col(col), F.col("mode_rating")))
              .drop("mode_rating"))


def add_audit_flags(df: DataFrame, flags: list[str]) -> DataFrame:
    """``was_corrected`` is the SQL OR of the flags, ``correction_count`` their sum."""
    any_flag: Column = F.col(flags[0])
    total: Column = F.col(flags[0]).cast("int")
    for f in flags[1:]:
        any_flag = any_flag | F.col(f)
        total = total + F.col(f).cast("int")
    return df.withColumn("was_corrected", any_flag).withColumn("correction_count", total.cast("int"))


FLAGS = ["was_exp_corrected", "was_salary_corrected", "was_age_corrected", "was_rating_imputed"]


def apply_cleaning(raw: DataFrame, stats: CleaningStats, cleaned_at: dt.datetime,
                   as_of: dt.date = SNAPSHOT_DATE, keep: list[str] | None = None) -> DataFrame:
    """Repairs each raw row with precomputed statistics; returns the 23 clean columns.

    ``keep`` names extra input columns to carry through unchanged.
    """
    keep = list(keep or [])
    carried = [F.col(c).alias(f"_keep_{c}") for c in keep]
    df = raw.select("*", *carried) if carried else raw
    df = clamp_min(df, "experience_years", 0, "was_exp_corrected")
    df = impute_group_median(df, stats)
    df = enforce_min_offset(df, "age", "experience_years", AGE_OVER_EXPERIENCE, "was_age_corrected")
    df = impute_group_mode(df, stats)
    df = add_audit_flags(df, FLAGS)
    df = (df.withColumn("hire_date", parse_date_strict("hire_date"))
            .withColumn("hire_year", F.year("hire_date"))
            .withColumn("tenure_years", tenure_years("hire_date", as_of))
            .withColumn("cleaned_at", F.lit(cleaned_at).cast("timestamp")))
    return df.select(*CLEAN_COLUMNS, *[F.col(f"_keep_{c}").alias(c) for c in keep])


def run_timestamp() -> dt.datetime:
    """One instant for a whole run, to microseconds."""
    return dt.datetime.now(dt.timezone.utc)


def clean_employees(raw: DataFrame, cleaned_at: dt.datetime | None = None,
                    as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """The clean layer: one row per raw row, repeats kept, 23 columns."""
    stats = cleaning_stats(raw)
    return apply_cleaning(raw, stats, cleaned_at or run_timestamp(), as_of)
