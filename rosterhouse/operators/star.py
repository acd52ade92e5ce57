"""Star schema of the workforce mart: seven dimensions and the employee fact.

Exact repeated raw rows count once. A cleaned row is publishable when its id
is present and carried by no differing raw row, every label and measure the
mart needs is present, the rating has a score and every label fits its
column. The other rows go to the quarantine table with the first rule they
break. Dimensions number their distinct labels 1..n in binary label order
and are rebuilt together with the fact on every build.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.config import BROADCAST_ROW_LIMIT, LENGTH_LIMITS, RATING_LIST, SNAPSHOT_DATE
from rosterhouse.functions.columns import date_key, month_name
from rosterhouse.operators.cleaning import CleaningStats, apply_cleaning
from rosterhouse.operators.relational import sized_broadcast, small_lookup, surrogate_keys
from rosterhouse.schemas import FACT_COLUMNS, RAW_COLUMNS

# Columns of the cleaned row that must be present to publish it.
REQUIRED_COLUMNS = [
    "department", "job_level", "country", "city", "performance_rating", "status",
    "work_mode", "hire_date", "salary", "age", "experience_years", "tenure_years",
]

# Quarantine reasons, in the order the rules are tested.
REASONS = ["null_id", "conflicting_id", "null_value", "unknown_rating", "too_long"]


def rating_scores(codes: DataFrame) -> DataFrame:
    """(code, score) of the performance rating list; a fixed list of a few rows."""
    return (codes.where(F.col("list_name") == RATING_LIST)
                 .select(F.col("code").alias("_rating_code"), F.col("score").alias("rating_score"))
                 .dropDuplicates(["_rating_code"]))


def contested_ids(raw: DataFrame) -> DataFrame:
    """(contested_id): employee ids that differing raw rows share.

    Rows are compared by a 128-bit hash whose least and greatest value per id are
    found before anything is shuffled, so an id on most rows costs no more than others.
    """
    # Hashes skip NULLs; which columns are NULL is hashed as a text of its own.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in RAW_COLUMNS])
    halves = [F.xxhash64(F.lit(seed), nulls, *RAW_COLUMNS) for seed in (0, 1)]
    spans = raw.where(F.col("employee_id").isNotNull()).groupBy(F.col("employee_id").alias("contested_id")).agg(
        *[f(h).alias(f"_{f.__name__}{i}") for i, h in enumerate(halves) for f in (F.min, F.max)])
    return spans.where("_min0 <> _max0 OR _min1 <> _max1").select("contested_id")


def distinct_with_conflicts(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``_conflict``, whether a differing row has the same employee id.

    Whole rows are shuffled once, by their content: rows of one id spread over all tasks.
    """
    contested, _ = small_lookup(contested_ids(raw))
    return (raw.select(*RAW_COLUMNS).distinct().join(contested, F.col("employee_id") == F.col("contested_id"), "left")
               .withColumn("_conflict", F.col("contested_id").isNotNull()).drop("contested_id"))


def quarantine_reason(required: list[str] = REQUIRED_COLUMNS) -> Column:
    """The first mart rule the cleaned row breaks, or NULL when it is publishable."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c, limit in LENGTH_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(c) > limit, F.lit(False))
    return (F.when(F.col("employee_id").isNull(), F.lit("null_id"))
             .when(F.col("_conflict"), F.lit("conflicting_id"))
             .when(any_null, F.lit("null_value"))
             .when(F.col("rating_score").isNull(), F.lit("unknown_rating"))
             .when(too_long, F.lit("too_long")))


def classify_rows(raw: DataFrame, codes: DataFrame, stats: CleaningStats,
                  cleaned_at: dt.datetime, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Distinct raw rows, cleaned, with ``reason`` (NULL when publishable).

    Columns: the clean columns that the mart publishes, ``reason`` and the raw
    columns prefixed ``raw_``, which only rows with a reason fill.
    """
    prefixed = distinct_with_conflicts(raw).select(*RAW_COLUMNS, "_conflict",
                                    *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS])
    cleaned = apply_cleaning(prefixed, stats, cleaned_at, as_of,
                             keep=["_conflict"] + [f"raw_{c}" for c in RAW_COLUMNS])
    scored = cleaned.join(F.broadcast(rating_scores(codes)),
                          F.col("performance_rating") == F.col("_rating_code"), "left").drop("_rating_code")
    judged = scored.withColumn("reason", quarantine_reason()).drop("_conflict")
    return judged.select("employee_id", *REQUIRED_COLUMNS, "reason",
                         *[F.when(F.col("reason").isNotNull(), F.col(f"raw_{c}")).alias(f"raw_{c}") for c in RAW_COLUMNS])


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Raw columns of the rows that cannot enter the mart, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS], "reason")


def publishable_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: natural key columns of the clean row and their names in the table."""

    table: str
    key: str
    natural: tuple[str, ...]
    names: tuple[str, ...]
    max_length: dict = field(default_factory=dict)


DIMENSIONS = [
    DimensionSpec("dim_department", "department_key", ("department",), ("department_name",)),
    DimensionSpec("dim_job_level", "job_level_key", ("job_level",), ("job_level_name",)),
    DimensionSpec("dim_location", "location_key", ("country", "city"), ("country", "city")),
    DimensionSpec("dim_performance_rating", "performance_rating_key", ("performance_rating",),
                  ("performance_rating",)),
    DimensionSpec("dim_status", "status_key", ("status",), ("status_name",)),
    DimensionSpec("dim_work_mode", "work_mode_key", ("work_mode",), ("work_mode_name",)),
]
DIMENSIONS_BY_TABLE = {d.table: d for d in DIMENSIONS}


def dimension_members(publishable: DataFrame) -> DataFrame:
    """Distinct (dim, k1, k2) labels of all six label dimensions, in one pass.

    Each row is spread over the six dimensions and reduced map-side, so only
    distinct labels are shuffled.
    """
    structs = []
    for spec in DIMENSIONS:
        k2 = F.col(spec.natural[1]) if len(spec.natural) > 1 else F.lit(None).cast("string")
        structs.append(F.struct(F.lit(spec.table).alias("dim"),
                                F.col(spec.natural[0]).alias("k1"), k2.alias("k2")))
    stacked = publishable.select(F.explode(F.array(*structs)).alias("m")).select("m.*")
    two_part = F.col("dim") == F.lit("dim_location")
    return stacked.where(F.col("k1").isNotNull() & (F.col("k2").isNotNull() | ~two_part)).distinct()


def keyed_members(members: DataFrame) -> DataFrame:
    """Adds ``key``: 1..n per dimension in binary order of its labels.

    The member counts are measured first: dimensions within the single-task
    limit are numbered by one window per dimension, larger ones by the range
    partitioned numbering of :func:`surrogate_keys`.
    """
    members, _ = small_lookup(members)
    sizes = {r["dim"]: r["n"] for r in members.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).collect()}
    small = [d for d, n in sizes.items() if n <= BROADCAST_ROW_LIMIT]
    large = [d for d, n in sizes.items() if n > BROADCAST_ROW_LIMIT]
    w = Window.partitionBy("dim").orderBy(F.col("k1").asc_nulls_first(), F.col("k2").asc_nulls_first())
    out = members.where(F.col("dim").isin(small)).withColumn("key", F.row_number().over(w).cast("int"))
    for d in large:
        part = surrogate_keys(members.where(F.col("dim") == d), ["k1", "k2"], "key", rows=sizes[d])
        out = out.unionByName(part.select(*out.columns))
    return out


def build_dimension(keyed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One dimension table from the keyed members."""
    rows = keyed.where(F.col("dim") == spec.table)
    names = [F.col("k1").alias(spec.names[0])]
    if len(spec.names) > 1:
        names.append(F.col("k2").alias(spec.names[1]))
    return rows.select(F.col("key").alias(spec.key), *names)


def dim_performance_rating(keyed: DataFrame, codes: DataFrame) -> DataFrame:
    """Rating members with the score of their code."""
    base = build_dimension(keyed, DIMENSIONS_BY_TABLE["dim_performance_rating"])
    scores = rating_scores(codes)
    return (base.join(F.broadcast(scores), F.col("performance_rating") == F.col("_rating_code"), "left")
                .select("performance_rating_key", "performance_rating",
                        F.col("rating_score").cast("smallint").alias("rating_score")))


def dim_date(publishable: DataFrame, date_col: str = "hire_date") -> DataFrame:
    """Every day from the first to the last date, both included."""
    bounds = publishable.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("smallint").alias("year"),
        F.quarter("full_date").cast("smallint").alias("quarter"),
        F.month("full_date").cast("smallint").alias("month"),
        month_name("full_date").alias("month_name"),
    )


def build_dimensions(publishable: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions of the publishable rows."""
    keyed = keyed_members(dimension_members(publishable))
    dims = {d.table: build_dimension(keyed, d) for d in DIMENSIONS
            if d.table != "dim_performance_rating"}
    dims["dim_performance_rating"] = dim_performance_rating(keyed, codes)
    dims["dim_date"] = dim_date(publishable)
    return dims


def resolve_keys(df: DataFrame, dims: dict[str, DataFrame],
                 dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Swaps each label for its dimension key by inner equi-joins on exact labels.

    Each dimension is broadcast when its measured size allows it.
    """
    dim_rows = dim_rows or {}
    for spec in DIMENSIONS:
        dim = dims[spec.table]
        lookup = dim.select(spec.key, *[F.col(n).alias(f"_{spec.table}_{n}") for n in spec.names])
        lookup = sized_broadcast(lookup, rows=dim_rows.get(spec.table))
        cond = None
        for c, n in zip(spec.natural, spec.names):
            e = F.col(c) == F.col(f"_{spec.table}_{n}")
            cond = e if cond is None else cond & e
        df = df.join(lookup, cond, "inner").drop(*[f"_{spec.table}_{n}" for n in spec.names])
    return df


def published_salary() -> Column:
    """The clean salary, a double, as the fact holds it: two casts round it half up to cents."""
    return F.col("salary").cast("decimal(13,3)").cast("decimal(10,2)")


def fact_employee(publishable: DataFrame, dims: dict[str, DataFrame],
                  dim_rows: dict[str, int] | None = None) -> DataFrame:
    """One row per publishable employee with six looked-up keys and a computed date key."""
    keyed = resolve_keys(publishable, dims, dim_rows)
    return keyed.select(
        "employee_id", "department_key", "job_level_key", "location_key",
        date_key("hire_date").alias("hire_date_key"),
        "performance_rating_key", "status_key", "work_mode_key",
        published_salary().alias("salary"),
        "age", "experience_years", "tenure_years",
    ).select(*FACT_COLUMNS)


@dataclass
class Star:
    """The eight mart tables, plus the quarantine of rows kept out of them."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame | None = None
    rows: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_employee"]
