"""The mart build: clean, quarantine, dimensions, fact, gates, publish.

Stages write their output and the next stage reads what was written, so a
lost executor recomputes at most one stage and the plans stay short. The
fact joins each dimension after the dimension's row count is known, so only
dimensions of measured size are broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.config import SNAPSHOT_DATE
from rosterhouse.operators.cleaning import CleaningStats, apply_cleaning, cleaning_stats, run_timestamp
from rosterhouse.operators.constraints import enforce, require_unique, row_rules
from rosterhouse.operators.quality import MART_KEYS
from rosterhouse.operators.relational import sized_broadcast
from rosterhouse.operators.profiling import column_statistics
from rosterhouse.operators.star import (
    DIMENSIONS, Star, build_dimensions, classify_rows, fact_employee, publishable_rows,
    published_salary, quarantine_rows,
)
from rosterhouse.schemas import DIMENSION_TABLES, FACT_COLUMNS, MART_TABLES, RAW_COLUMNS
from rosterhouse.sources.warehouse import StagedTable, Warehouse

MART = "mart"


@dataclass
class StarBuild:
    run_id: str
    star: Star
    staged: dict[str, StagedTable]
    gate_results: list[tuple[str, str, int]]


def fact_gate(star: Star) -> DataFrame:
    """NULLs, id length and references of the fact, in one pass over it.

    Each dimension's keys are left-joined (broadcast within the measured size
    limit); a non-NULL fact key without a match breaks its reference.
    """
    fact = star.fact
    for fk, dim, pk in MART_KEYS:
        keys = star[dim].select(F.col(pk).alias(f"_found_{fk}"), F.lit(True).alias(f"_hit_{fk}")
                                ).dropDuplicates([f"_found_{fk}"])
        fact = fact.join(sized_broadcast(keys, rows=star.rows.get(dim)),
                         F.col(fk) == F.col(f"_found_{fk}"), "left")
    checks = {f"{fk} references {dim}": F.col(fk).isNull() | F.col(f"_hit_{fk}").isNotNull()
              for fk, dim, _ in MART_KEYS}
    return row_rules(fact, "fact_employee", not_null=FACT_COLUMNS, fits={"employee_id": 20},
                     checks=checks)


def dimension_gate(star: Star) -> DataFrame:
    """Keys and labels of all seven dimensions: present, unique, within length, scored."""
    parts = []
    for spec in DIMENSIONS:
        limit = {"dim_job_level": 50, "dim_performance_rating": 50, "dim_status": 20,
                 "dim_work_mode": 20}.get(spec.table, 100)
        names = [F.col(n) for n in spec.names]
        too_long = F.lit(False)
        for n in names:
            too_long = too_long | F.coalesce(F.length(n) > limit, F.lit(False))
        missing = F.col(spec.key).isNull()
        for n in names:
            missing = missing | n.isNull()
        if spec.table == "dim_performance_rating":
            missing = missing | F.col("rating_score").isNull()
        parts.append(star[spec.table].select(
            F.lit(spec.table).alias("table_name"), F.col(spec.key).alias("key"),
            F.to_json(F.struct(*names)).alias("label"), missing.alias("missing"),
            too_long.alias("too_long")))
    dates = star["dim_date"].select(
        F.lit("dim_date").alias("table_name"), F.col("date_key").alias("key"),
        F.col("full_date").cast("string").alias("label"),
        (F.col("date_key").isNull() | F.col("full_date").isNull()).alias("missing"),
        F.lit(False).alias("too_long"))
    union = parts[0]
    for p in [*parts[1:], dates]:
        union = union.unionByName(p)
    per_table = union.groupBy("table_name").agg(
        F.count_if("missing").alias("keys and labels not null"),
        F.count_if("too_long").alias("labels within length"),
        (F.count(F.lit(1)) - F.count_distinct("key")).alias("key unique"),
        (F.count(F.lit(1)) - F.count_distinct("label")).alias("label unique"))
    rules = ["keys and labels not null", "labels within length", "key unique", "label unique"]
    return per_table.unpivot(["table_name"], rules, "rule", "violations").select(
        "table_name", "rule", F.col("violations").cast("long"))


def mart_gates(star: Star) -> list[DataFrame]:
    """Key, NULL, length and reference rules of the eight mart tables, in three jobs."""
    return [fact_gate(star), require_unique(star.fact, ["employee_id"], "fact_employee"),
            dimension_gate(star)]


def build_star(spark: SparkSession, raw: DataFrame, codes: DataFrame, warehouse: Warehouse,
               cleaned_at: dt.datetime | None = None, as_of: dt.date = SNAPSHOT_DATE,
               run_id: str | None = None, collect_statistics: bool = True,
               stats: CleaningStats | None = None, publish: bool = True) -> StarBuild:
    """Builds, checks and publishes the mart and its quarantine from the raw layer.

    Raises :class:`GateError` and publishes nothing if a gate fails; readers
    then keep seeing the previous mart. With ``publish`` off the checked
    tables are only staged, for a caller that publishes several layers together.
    """
    run_id = run_id or warehouse.new_run_id()
    cleaned_at = cleaned_at or run_timestamp()
    stats = stats or cleaning_stats(raw)

    # Stored once, as the dimensions, the quarantine and the fact all read it.
    classified = warehouse.stage("work", "classified_rows",
                                 classify_rows(raw, codes, stats, cleaned_at, as_of), run_id, count=False)
    classified_df = warehouse.read_staged(classified)
    publishable = publishable_rows(classified_df)

    dims = build_dimensions(publishable, codes)
    staged: dict[str, StagedTable] = warehouse.stage_many(
        MART, {"mart_quarantine": quarantine_rows(classified_df),
               **{name: dims[name] for name in DIMENSION_TABLES}}, run_id)
    dims_read = {n: warehouse.read_staged(staged[n]) for n in DIMENSION_TABLES}
    dim_rows = {n: staged[n].rows for n in DIMENSION_TABLES}
    staged["fact_employee"] = warehouse.stage(
        MART, "fact_employee", fact_employee(publishable, dims_read, dim_rows), run_id)

    star = Star({n: warehouse.read_staged(staged[n]) for n in MART_TABLES},
                quarantine=warehouse.read_staged(staged["mart_quarantine"]),
                rows={n: staged[n].rows for n in MART_TABLES})
    warehouse.discard(classified)
    results = enforce(mart_gates(star))
    if publish:
        warehouse.publish(run_id, [staged[n] for n in (*MART_TABLES, "mart_quarantine")])

    if collect_statistics:
        stats_table = column_statistics({n: star[n] for n in MART_TABLES})
        staged["mart_column_statistics"] = warehouse.stage(MART, "mart_column_statistics",
                                                           stats_table, run_id)
        if publish:
            warehouse.publish(run_id, [staged["mart_column_statistics"]])
    return StarBuild(run_id, star, staged, results)


CORRECTION_LOG = "correction_log"
# Repaired columns with the flag that tells it.
REPAIRED = {"experience_years": "was_exp_corrected", "salary": "was_salary_corrected", "age": "was_age_corrected",
            "performance_rating": "was_rating_imputed"}


def correction_log(raw: DataFrame, fact: DataFrame, stats: CleaningStats) -> DataFrame:
    """One row per fact employee and repaired column, with the delivered and the published value as text."""
    kept = [F.col(c).alias(f"raw_{c}") for c in REPAIRED]
    cleaned = apply_cleaning(raw.select(*RAW_COLUMNS, *kept), stats, run_timestamp(), keep=[f"raw_{c}" for c in REPAIRED])
    money = cleaned.withColumn("salary", published_salary())
    values = F.array(*[F.when(F.col(flag), F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").cast("string").alias("raw_value"),
                                                    F.col(c).cast("string").alias("published_value")))
                       for c, flag in REPAIRED.items()])
    repaired = money.select("employee_id", F.explode(F.filter(values, lambda v: v.isNotNull())).alias("v")).select("employee_id", "v.*")
    # An employee in the fact has one raw row, delivered once or repeatedly.
    return repaired.distinct().join(fact.select("employee_id"), "employee_id", "left_semi")


def build_correction_log(spark: SparkSession, raw: DataFrame, codes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Builds the mart and, from the same cleaning statistics, the log of every repaired value beside it."""
    stats, run_id = cleaning_stats(raw), warehouse.new_run_id()
    build = build_star(spark, raw, codes, warehouse, run_id=run_id, stats=stats, collect_statistics=False, publish=False)
    staged = warehouse.stage(MART, CORRECTION_LOG, correction_log(raw, build.star.fact, stats), run_id)
    log = warehouse.read_staged(staged)
    unknown = log.join(build.star.fact, "employee_id", "left_anti").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(CORRECTION_LOG).alias("table_name"), F.lit("employees are in the fact").alias("rule"), "violations")
    enforce([unknown, require_unique(log, ["employee_id", "column_name"], CORRECTION_LOG)])
    warehouse.publish(run_id, [*build.staged.values(), staged])
    return log


def read_published_star(warehouse: Warehouse) -> Star:
    """The mart tables readers currently see, with their recorded row counts."""
    current = {n: warehouse.current(MART, n) for n in (*MART_TABLES, "mart_quarantine")}
    missing = [n for n, t in current.items() if t is None]
    if missing:
        raise LookupError(f"no published mart tables {missing} under {warehouse.root}")
    spark = warehouse.spark
    return Star({n: spark.read.parquet(current[n].path) for n in MART_TABLES},
                quarantine=spark.read.parquet(current["mart_quarantine"].path),
                rows={n: current[n].rows for n in MART_TABLES})
