"""Quality checks and audits of the clean layer and the mart.

Row checks on one table are folded into a single aggregate so that each
table is scanned once per report; the labelled rows are produced from that
one-row result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterhouse.config import (
    AGE_OVER_EXPERIENCE, JOB_LEVEL_LIST, MIN_WORKING_AGE, SALARY_OUTLIER, SNAPSHOT_DATE,
)
from rosterhouse.functions.columns import count_where, pct
from rosterhouse.operators.cleaning import cleaning_stats, department_rating_modes
from rosterhouse.operators.relational import sized_broadcast
from rosterhouse.schemas import RAW_COLUMNS


def merge_rows(*parts: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row results (their names differ)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.groupBy().agg(*[F.max(c).alias(c) for c in out.columns])


def labelled_rows(wide: DataFrame, rows: Sequence[tuple[str, Column, Column | None, Column]],
                  ) -> DataFrame:
    """Turns a one-row result into labelled (check_name, cnt, pct, status) rows."""
    structs = [F.struct(F.lit(name).alias("check_name"), cnt.cast("long").alias("cnt"),
                        (p if p is not None else F.lit(None)).cast("double").alias("pct"),
                        status.alias("status"), F.lit(i).alias("_o"))
               for i, (name, cnt, p, status) in enumerate(rows)]
    return (wide.select(F.explode(F.array(*structs)).alias("s"))
                .select("s.check_name", "s.cnt", "s.pct", "s.status", "s._o")
                .orderBy("_o").drop("_o"))


def pass_fail(ok: Column) -> Column:
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def listed_codes(codes: DataFrame, list_name: str) -> list[str]:
    """Codes of one fixed reference list (a handful of rows)."""
    return [r["code"] for r in codes.where(F.col("list_name") == list_name)
                                    .select("code").distinct().collect()]


def clean_layer_checks(raw: DataFrame, clean: DataFrame, codes: DataFrame,
                       as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Nineteen labelled checks of the clean layer, one scan of each layer."""
    levels = listed_codes(codes, JOB_LEVEL_LIST)
    c = F.col
    clean_agg = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("employee_id").alias("ids"),
        count_where(c("salary") <= 0).alias("neg_salary"),
        count_where(c("age") < c("experience_years") + AGE_OVER_EXPERIENCE).alias("age_exp"),
        count_where(c("tenure_years") < 0).alias("neg_tenure"),
        count_where(c("experience_years") < 0).alias("neg_exp"),
        *[F.count_if(c(n).isNull()).alias(f"null_{n}") for n in
          ("employee_id", "department", "job_level", "salary", "age", "performance_rating",
           "hire_date")],
        count_where(c("job_level").isNotNull() & ~c("job_level").isin(levels)).alias("bad_level"),
        count_where(c("salary") < 0).alias("salary_lt_0"),
        count_where(c("salary") > SALARY_OUTLIER).alias("salary_gt_1m"),
        count_where(c("hire_date") > F.lit(as_of)).alias("future"),
        count_where(c("hire_year") != F.year("hire_date")).alias("bad_year"),
    )
    wide = merge_rows(raw.agg(F.count(F.lit(1)).alias("raw_rows")), clean_agg)
    n = c("clean_rows")

    def rule(label: str, col: str, with_pct: bool = False):
        return (label, c(col), pct(col, n) if with_pct else None, pass_fail(c(col) == 0))

    counts_equal = pass_fail(c("raw_rows") == n)
    rows = [
        ("Row count - raw", c("raw_rows"), None, counts_equal),
        ("Row count - clean", n, None, counts_equal),
        ("Unique employee_ids", c("ids"), None, pass_fail(c("ids") == n)),
        rule("Negative salaries", "neg_salary", True),
        rule("Age/Exp violations", "age_exp", True),
        rule("Negative tenure", "neg_tenure", True),
        rule("Negative experience", "neg_exp", True),
        *[rule(f"NULL - {x}", f"null_{x}") for x in
          ("employee_id", "department", "job_level", "salary", "age", "performance_rating",
           "hire_date")],
        rule("Invalid job_level", "bad_level"),
        rule("Salary < 0", "salary_lt_0"),
        rule("Salary > 1M", "salary_gt_1m"),
        rule("future_hire_dates", "future"),
        rule("invalid_hire_year", "bad_year"),
    ]
    return labelled_rows(wide, rows)


def correction_totals(clean: DataFrame) -> DataFrame:
    """Corrected rows and total corrections; NULL when no flag is known."""
    return clean.agg(F.sum(F.col("was_corrected").cast("int")).cast("long").alias("corrected_rows"),
                     F.sum("correction_count").cast("long").alias("total_corrections"))


def clean_summary(clean: DataFrame) -> DataFrame:
    """Nine (metric, value) text lines describing the clean layer."""
    agg = clean.agg(
        F.count(F.lit(1)).cast("string").alias("SUMMARY"),
        F.count_distinct("employee_id").cast("string").alias("Unique employees"),
        F.count_distinct("department").cast("string").alias("Departments"),
        F.count_distinct("job_level").cast("string").alias("Job levels"),
        F.min("hire_year").cast("string").alias("Min hire year"),
        F.max("hire_year").cast("string").alias("Max hire year"),
        F.min("tenure_years").cast("decimal(5,1)").cast("string").alias("Min tenure"),
        F.max("tenure_years").cast("decimal(5,1)").cast("string").alias("Max tenure"),
        F.sum((F.col("tenure_years") * 10).cast("long")).alias("_tenths"), F.count("tenure_years").alias("_n"),
    )
    # Whole numbers round the exact mean once, half away from zero.
    mean = F.expr("signum(_tenths) * ((2 * abs(_tenths) + _n) div nullif(2 * _n, 0)) / 10")
    agg = agg.withColumn("Avg tenure", mean.cast("decimal(6,1)").cast("string")).drop("_tenths", "_n")
    names = agg.columns
    structs = [F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").alias("value"), F.lit(i).alias("_o"))
               for i, m in enumerate(names)]
    return (agg.select(F.explode(F.array(*structs)).alias("s"))
               .select("s.metric", "s.value", "s._o").orderBy("_o").drop("_o"))


ISSUES = [
    ("Negative experience_years", "was_exp_corrected"),
    ("Non-positive salary", "was_salary_corrected"),
    ("Age / Experience violations", "was_age_corrected"),
    ("Missing performance_rating", "was_rating_imputed"),
    ("Total records with at least one issue", "was_corrected"),
]


def issue_summary(clean: DataFrame) -> DataFrame:
    """Rows with each audit flag true, and with any, with their share of all rows."""
    agg = clean.agg(F.count(F.lit(1)).alias("_rows"),
                    *[count_where(F.col(flag)).alias(f"_{i}") for i, (_, flag) in enumerate(ISSUES)])
    structs = [F.struct(F.lit(label).alias("issue"), F.col(f"_{i}").cast("long").alias("records"),
                        pct(f"_{i}", "_rows").alias("pct"), F.lit(i).alias("_o"))
               for i, (label, _) in enumerate(ISSUES)]
    return (agg.select(F.explode(F.array(*structs)).alias("s"))
               .select("s.issue", "s.records", "s.pct", "s._o").orderBy("_o").drop("_o"))


def correction_distribution(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("correction_count").agg(F.count(F.lit(1)).alias("records"))
                 .orderBy(F.col("correction_count").asc_nulls_first()))


def salary_imputation_audit(raw: DataFrame) -> DataFrame:
    """Per (department, job level) with a salary to repair: how many and by which median."""
    groups = (raw.groupBy("department", "job_level")
                 .agg(count_where(F.col("salary") <= 0).alias("imputed_rows"),
                      count_where(F.col("salary") > 0).alias("valid_rows"))
                 .where(F.col("imputed_rows") > 0))
    stats = cleaning_stats(raw)
    joined = groups.join(stats.group_medians.select("department", "job_level", "group_median"),
                         ["department", "job_level"], "left")
    use_group = F.col("group_median").isNotNull()
    return joined.select(
        "department", "job_level", F.col("imputed_rows").cast("long"),
        F.col("valid_rows").cast("long"),
        F.when(use_group, F.col("group_median")).otherwise(
            F.lit(stats.global_median).cast("double")).alias("median_used"),
        F.when(use_group, F.lit("group")).otherwise(F.lit("global")).alias("source"),
    ).orderBy(F.col("department").asc_nulls_first(), F.col("job_level").asc_nulls_first())


def rating_imputation_audit(raw: DataFrame) -> DataFrame:
    """Per department with missing ratings: how many and the mode that fills them."""
    missing = (raw.where(F.col("performance_rating").isNull())
                  .groupBy("department").agg(F.count(F.lit(1)).alias("missing_rows")))
    modes = department_rating_modes(raw)
    return (missing.join(modes, "department", "left")
                   .select("department", F.col("missing_rows").cast("long"), "mode_rating",
                           F.col("mode_rows").cast("long"))
                   .orderBy(F.col("department").asc_nulls_first()))


def conflicting_ids(raw: DataFrame) -> DataFrame:
    """Ids carried by raw rows that differ in some column (NULL equals NULL)."""
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.where(F.col("employee_id").isNotNull())
                    .groupBy("employee_id")
                    .agg(F.sum("_copies").cast("long").alias("raw_rows"),
                         F.count(F.lit(1)).cast("long").alias("versions"))
                    .where(F.col("versions") >= 2))


def constraint_violations(clean: DataFrame) -> DataFrame:
    """Clean rows breaking the key and check rules, per rule and employee id.

    One aggregate per id gives all four rules; a NULL predicate passes.
    """
    c = F.col
    per_id = clean.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_where(c("salary") <= 0).alias("_salary"),
        count_where(c("age") < c("experience_years") + AGE_OVER_EXPERIENCE).alias("_age"),
    )
    rules = F.array(
        F.struct(F.lit("employee_id not null").alias("rule"),
                 F.when(c("employee_id").isNull(), c("_rows")).alias("rows")),
        F.struct(F.lit("employee_id unique").alias("rule"),
                 F.when(c("employee_id").isNotNull() & (c("_rows") >= 2), c("_rows")).alias("rows")),
        F.struct(F.lit("chk_salary_positive").alias("rule"),
                 F.when(c("_salary") > 0, c("_salary")).alias("rows")),
        F.struct(F.lit("chk_age_experience").alias("rule"),
                 F.when(c("_age") > 0, c("_age")).alias("rows")),
    )
    return (per_id.select("employee_id", F.explode(rules).alias("r"))
                  .where(F.col("r.rows").isNotNull())
                  .select("r.rule", "employee_id", F.col("r.rows").cast("long").alias("rows")))


MART_KEYS = [
    ("department_key", "dim_department", "department_key"),
    ("job_level_key", "dim_job_level", "job_level_key"),
    ("location_key", "dim_location", "location_key"),
    ("hire_date_key", "dim_date", "date_key"),
    ("performance_rating_key", "dim_performance_rating", "performance_rating_key"),
    ("status_key", "dim_status", "status_key"),
    ("work_mode_key", "dim_work_mode", "work_mode_key"),
]


def mart_checks(tables: dict[str, DataFrame], clean: DataFrame,
                dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Fact count, count match with the clean layer, orphan keys and measure sanity.

    The fact is scanned once: each dimension's keys are left-joined (broadcast
    when their measured size allows) and every check is one conditional count.
    """
    dim_rows = dim_rows or {}
    fact = tables["fact_employee"]
    for fk, dim, pk in MART_KEYS:
        keys = tables[dim].select(F.col(pk).alias(f"_found_{fk}"), F.lit(True).alias(f"_hit_{fk}")
                                  ).dropDuplicates([f"_found_{fk}"])
        fact = fact.join(sized_broadcast(keys, rows=dim_rows.get(dim)),
                         F.col(fk) == F.col(f"_found_{fk}"), "left")
    fact_agg = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(f"_hit_{fk}").isNull()).alias(f"orphan_{fk}") for fk, _, _ in MART_KEYS],
        count_where(F.col("salary") <= 0).alias("bad_salary"),
        count_where(F.col("age") < MIN_WORKING_AGE).alias("young"),
        count_where(F.col("tenure_years") < 0).alias("neg_tenure"),
    )
    wide = merge_rows(clean.agg(F.count(F.lit(1)).alias("clean_rows")), fact_agg)
    c = F.col

    def zero(label: str, col: str):
        return (label, c(col), None, pass_fail(c(col) == 0))

    rows = [
        ("fact_employee row count", c("fact_rows"), None, F.lit(None).cast("string")),
        ("Row count match", F.lit(None), None, pass_fail(c("fact_rows") == c("clean_rows"))),
        *[zero(f"Orphan {fk}", f"orphan_{fk}") for fk, _, _ in MART_KEYS],
        zero("Salary <= 0", "bad_salary"),
        zero("Age < 18", "young"),
        zero("Negative tenure", "neg_tenure"),
    ]
    return labelled_rows(wide, rows).drop("pct")
