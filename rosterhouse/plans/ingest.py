"""Load of delivered extract files into the raw layer, and the full refresh.

The load parses every file once into a staged table, derives the typed rows
of accepted files and a per-file report from it, reconciles loaded rows with
parsed records per file, and only then publishes the raw layer. A failed or
stopped run leaves the previously published raw layer in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.config import AGE_OVER_EXPERIENCE, SNAPSHOT_DATE
from rosterhouse.operators.cleaning import apply_cleaning, cleaning_stats, run_timestamp
from rosterhouse.operators.constraints import enforce, require_unique, row_rules
from rosterhouse.operators.quality import clean_layer_checks, mart_checks
from rosterhouse.plans.mart import MART, build_star
from rosterhouse.schemas import MART_TABLES, RAW_COLUMNS
from rosterhouse.sources.extracts import parse_extract_files, typed_records
from rosterhouse.sources.warehouse import StagedTable, Warehouse

RAW, CLEAN = "raw", "clean"
RAW_TABLE, CLEAN_TABLE = "hr_employees_raw", "hr_employees"


class ReconciliationError(RuntimeError):
    """Loaded rows differ from parsed records for some file; nothing was published."""


@dataclass
class ExtractLoad:
    run_id: str
    raw: StagedTable
    file_report: StagedTable


def load_extracts(spark: SparkSession, files: DataFrame, warehouse: Warehouse,
                  run_id: str | None = None, publish: bool = True) -> ExtractLoad:
    """Parses, checks, reconciles and publishes the raw layer from extract files.

    With ``publish`` off the checked tables are only staged, for a caller that
    publishes several layers together.
    """
    # Each file is parsed once; the per-file report and the typed rows both read the
    # cached parse and are written as concurrent jobs. Lost cache blocks are parsed again.
    parsed_df = parse_extract_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return load_parsed(parsed_df, warehouse, run_id, publish)
    finally:
        parsed_df.unpersist()


def load_parsed(parsed_df: DataFrame, warehouse: Warehouse, run_id: str | None = None, publish: bool = True) -> ExtractLoad:
    """:func:`load_extracts` of files that are parsed already; the parse is read twice."""
    run_id = run_id or warehouse.new_run_id()
    staged = warehouse.stage_many(RAW, {"extract_file_report": parsed_df.drop("records"),
                                        RAW_TABLE: typed_records(parsed_df)}, run_id)
    report, raw = staged["extract_file_report"], staged[RAW_TABLE]

    loaded = (warehouse.read_staged(raw).groupBy("file_name")
                       .agg(F.count(F.lit(1)).alias("loaded")))
    expected = (warehouse.read_staged(report).where("accepted")
                         .select("file_name", F.col("record_count").alias("expected")))
    mismatched = (expected.join(loaded, "file_name", "full")
                          .where(F.coalesce("loaded", F.lit(0)) != F.coalesce("expected", F.lit(0))))
    wrong = warehouse.stage(RAW, "extract_mismatches", mismatched, run_id)
    if wrong.rows:
        raise ReconciliationError(f"loaded rows differ from parsed records in {wrong.rows} files, listed in {wrong.path}")
    warehouse.discard(wrong)
    if publish:
        warehouse.publish(run_id, [raw, report])
    return ExtractLoad(run_id, raw, report)


def clean_gates(raw: DataFrame, clean: DataFrame, strict: bool = False) -> list[DataFrame]:
    """The clean layer keeps every raw row and meets its check rules.

    The key rules (id present and unique) are enforced only if ``strict``: the layer
    keeps repeated rows, and the mart quarantine takes missing and shared ids.
    """
    c = F.col
    checks = {
        "chk_salary_positive": c("salary") > 0,
        "chk_age_experience": c("age") >= c("experience_years") + AGE_OVER_EXPERIENCE,
    }
    counts = (raw.agg(F.count(F.lit(1)).alias("r"))
                 .unionByName(clean.agg(F.count(F.lit(1)).alias("r")).select(
                     (-F.col("r")).alias("r")))
                 .agg(F.abs(F.sum("r")).alias("violations"))
                 .select(F.lit(CLEAN_TABLE).alias("table_name"),
                         F.lit("row count equals raw").alias("rule"),
                         F.col("violations").cast("long")))
    gates = [row_rules(clean, CLEAN_TABLE, not_null=["employee_id"] if strict else [], checks=checks), counts]
    return gates + ([require_unique(clean, ["employee_id"], CLEAN_TABLE)] if strict else [])


def refresh_warehouse(spark: SparkSession, files: DataFrame, codes: DataFrame,
                      warehouse: Warehouse, cleaned_at: dt.datetime | None = None,
                      as_of: dt.date = SNAPSHOT_DATE, run_id: str | None = None) -> DataFrame:
    """Load, clean, build and check; each stage reads the tables the one before staged.

    Every layer passes its gates before the next stage starts, and all layers
    are published together at the end, so a run stopped at any stage leaves
    the previous run's tables as readers see them, and can simply be rerun.
    Returns (layer, table_name, row_count) of the tables the run published.
    """
    run_id = run_id or warehouse.new_run_id()
    load = load_extracts(spark, files, warehouse, run_id, publish=False)
    warehouse.publish(run_id, stage_refresh(spark, load, codes, warehouse, cleaned_at, as_of))
    tables = [(RAW, RAW_TABLE), (CLEAN, CLEAN_TABLE)]
    tables += [(MART, n) for n in (*MART_TABLES, "mart_quarantine")]
    wanted = F.lit(False)
    for layer, name in tables:
        wanted = wanted | ((F.col("layer") == layer) & (F.col("table_name") == name))
    return warehouse.published_counts().where(wanted).orderBy("layer", "table_name")


def stage_refresh(spark: SparkSession, load: ExtractLoad, codes: DataFrame, warehouse: Warehouse,
                  cleaned_at: dt.datetime | None = None, as_of: dt.date = SNAPSHOT_DATE) -> list[StagedTable]:
    """Cleans, builds and checks what ``load`` staged; returns all tables of its run, ready to publish."""
    run_id, cleaned_at = load.run_id, cleaned_at or run_timestamp()
    raw = warehouse.read_staged(load.raw).select(*RAW_COLUMNS)
    stats = cleaning_stats(raw)
    clean_staged = warehouse.stage(CLEAN, CLEAN_TABLE, apply_cleaning(raw, stats, cleaned_at, as_of),
                                   run_id)
    clean = warehouse.read_staged(clean_staged)
    enforce(clean_gates(raw, clean))
    checks = warehouse.stage(CLEAN, "clean_layer_checks", clean_layer_checks(raw, clean, codes, as_of),
                             run_id)

    build = build_star(spark, raw, codes, warehouse, cleaned_at, as_of, run_id, stats=stats,
                       publish=False)
    # The check sets are reports for people; the gates that stop a publish ran above.
    mart_report = warehouse.stage(MART, "mart_checks",
                                  mart_checks(build.star.tables, clean, build.star.rows), run_id)

    return [load.raw, load.file_report, clean_staged, checks, *build.staged.values(), mart_report]
