"""Entry points that run one warehouse job over a folder of source tables.

Each function takes a Spark session and the folder holding the Parquet
source tables (employee_records, hr_extract_files, hr_reference_codes) and
returns the job's result as a DataFrame.

Jobs over the warehouse also take its root folder. Loads and builds publish
there, replacing what was published before, and reports and dimensions read
the mart published there. Without a root, a job works in a new warehouse under
``spark.checkpoint.dir`` and builds what it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.config import (
    AGE_BINS, HIGH_PERFORMER_SCORE, SALARY_BINS, TENURE_BINS,
)
from rosterhouse.functions.columns import mean
from rosterhouse.operators import dashboard, history, labels, pay, profiling, quality, reports
from rosterhouse.operators.cleaning import apply_cleaning, cleaning_stats, run_timestamp
from rosterhouse.operators.cleaning import clean_employees as clean_rows
from rosterhouse.operators.constraints import enforce
from rosterhouse.operators.star import Star
from rosterhouse.plans import deliveries, filters, ingest, mart, versions
from rosterhouse.plans import history as kept
from rosterhouse.schemas import RAW_COLUMNS
from rosterhouse.session import new_run_dir
from rosterhouse.sources import extracts, sinks
from rosterhouse.sources.tables import (
    read_employee_records, read_extract_files, read_reference_codes, read_status_changes,
)
from rosterhouse.sources.warehouse import Warehouse


def warehouse_at(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_run_dir(spark, "warehouse"))


def publish_star(spark: SparkSession, base_dir: str, root: str | None, collect_statistics: bool = False) -> Star:
    """Builds, gates and publishes the mart from the raw records; returns its tables."""
    return mart.build_star(spark, read_employee_records(spark, base_dir), read_reference_codes(spark, base_dir),
                           warehouse_at(spark, root), collect_statistics=collect_statistics).star


def published_star(spark: SparkSession, base_dir: str, root: str | None) -> Star:
    """The mart published under ``root``; without a root, one built for this call."""
    return mart.read_published_star(Warehouse(spark, root)) if root else publish_star(spark, base_dir, None)


# Ingest ---------------------------------------------------------------------

def load_hr_extracts(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse_at(spark, warehouse)
    ingest.load_extracts(spark, read_extract_files(spark, base_dir), wh)
    return wh.read(ingest.RAW, ingest.RAW_TABLE)


def extract_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.reconcile(extracts.parse_extract_files(read_extract_files(spark, base_dir)))


def extract_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.bad_records(extracts.parse_extract_files(read_extract_files(spark, base_dir)))


def extract_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of arrival: files, resends, rejected files and records of the extract deliveries."""
    return extracts.delivery_report(read_extract_files(spark, base_dir))


def infer_extract_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return sinks.read_extracts_inferred(spark, read_extract_files(spark, base_dir),
                                        new_run_dir(spark, "extract_csv"))


def refresh_warehouse(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    return ingest.refresh_warehouse(spark, read_extract_files(spark, base_dir),
                                    read_reference_codes(spark, base_dir), warehouse_at(spark, warehouse))


def merge_extract_deliveries(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """One current record per employee from successive deliveries, written as the raw layer."""
    merged = deliveries.merge_deliveries(read_extract_files(spark, base_dir), warehouse_at(spark, warehouse))
    return merged.select(*RAW_COLUMNS, "file_name")


def build_employee_versions(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each employee's record, with the files that brought and replaced it."""
    return versions.extend_versions(read_extract_files(spark, base_dir), warehouse_at(spark, warehouse))


def conform_labels(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Spelling variants of each label with the one that replaces them.

    Also publishes the raw records with conformed labels, which cleaning can read.
    """
    wh = warehouse_at(spark, warehouse)
    raw = read_employee_records(spark, base_dir)
    run_id = wh.new_run_id()
    found = wh.stage(ingest.RAW, "label_variants", labels.conformed_labels(raw, read_reference_codes(spark, base_dir)), run_id)
    rows = wh.stage(ingest.RAW, "hr_employees_conformed", labels.with_conformed_labels(raw, wh.read_staged(found)), run_id)
    wh.publish(run_id, [found, rows])
    return wh.read_staged(found)


# Clean layer and its sinks --------------------------------------------------

def clean_employees(spark: SparkSession, base_dir: str, warehouse: str | None = None, strict: bool = False) -> DataFrame:
    """Repairs the raw records and publishes them as the clean layer if its rules hold.

    ``strict`` also refuses missing and repeated employee ids.
    """
    wh = warehouse_at(spark, warehouse)
    run_id = wh.new_run_id()
    raw = read_employee_records(spark, base_dir)
    staged = wh.stage(ingest.CLEAN, ingest.CLEAN_TABLE, clean_rows(raw), run_id)
    enforce(ingest.clean_gates(raw, wh.read_staged(staged), strict))
    wh.publish(run_id, [staged])
    return wh.read(ingest.CLEAN, ingest.CLEAN_TABLE)


def export_clean_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_rows(read_employee_records(spark, base_dir))
    path = new_run_dir(spark, "clean_csv")
    sinks.export_csv(clean, path)
    return sinks.read_clean_csv(spark, path)


def publish_clean_by_hire_year(spark: SparkSession, base_dir: str) -> DataFrame:
    # Staged first, as dealing rows out by ranges reads them twice.
    wh, path = warehouse_at(spark, None), new_run_dir(spark, "clean_by_hire_year")
    staged = wh.stage("work", ingest.CLEAN_TABLE, clean_rows(read_employee_records(spark, base_dir)), wh.new_run_id(), count=False)
    clean = wh.read_staged(staged)
    sinks.write_clustered(clean, path, partition_by="hire_year",
                          sort_by=["department", "job_level", "salary"])
    wh.discard(staged)
    return sinks.read_clustered(spark, path, clean.columns, "hire_year")


# Mart ------------------------------------------------------------------------

def build_star(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Builds, gates and publishes the mart with its column statistics; returns the fact."""
    return publish_star(spark, base_dir, warehouse, collect_statistics=True).fact


def build_correction_log(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every repaired value of the mart's employees, as delivered and as published."""
    return mart.build_correction_log(spark, read_employee_records(spark, base_dir), read_reference_codes(spark, base_dir),
                                     warehouse_at(spark, warehouse))


def publish_fact_for_filters(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes the fact for reads by any one of its keys, and reports the rows that each such read opens."""
    wh = warehouse_at(spark, warehouse)
    star = published_star(spark, base_dir, warehouse) if warehouse else publish_star(spark, base_dir, wh.root)
    return filters.publish_for_filters(star, wh)


def mart_quarantine(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    return published_star(spark, base_dir, warehouse).quarantine


def dim_department(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Department dimension: one key per department label, in label order."""
    return published_star(spark, base_dir, warehouse)["dim_department"]


def dim_job_level(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Job level dimension, numbered alphabetically rather than by seniority."""
    return published_star(spark, base_dir, warehouse)["dim_job_level"]


def dim_location(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Location dimension keyed by (country, city)."""
    return published_star(spark, base_dir, warehouse)["dim_location"]


def dim_performance_rating(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rating dimension with the score of each rating label."""
    return published_star(spark, base_dir, warehouse)["dim_performance_rating"]


def dim_status(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Employment status dimension."""
    return published_star(spark, base_dir, warehouse)["dim_status"]


def dim_work_mode(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Work mode dimension (on-site, hybrid, remote)."""
    return published_star(spark, base_dir, warehouse)["dim_work_mode"]


def dim_date(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Gap-free calendar from the first to the last published hire date."""
    return published_star(spark, base_dir, warehouse)["dim_date"]


def mart_table_counts(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.mart_table_counts(published_star(spark, base_dir, warehouse))


def mart_column_statistics(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Column statistics of the published mart; a call without a warehouse builds one first."""
    wh = warehouse_at(spark, warehouse)
    if not warehouse:
        mart.build_star(spark, read_employee_records(spark, base_dir), read_reference_codes(spark, base_dir), wh)
    return wh.read(mart.MART, "mart_column_statistics")


def refresh_dashboard(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes the mart and computes every figure of the dashboard pages from it."""
    star = publish_star(spark, base_dir, warehouse)
    return dashboard.dashboard_figures(star, read_reference_codes(spark, base_dir))


def pay_review(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every employee's salary against the one expected for department, level, location and experience."""
    return pay.pay_review(published_star(spark, base_dir, warehouse))


# History ---------------------------------------------------------------------

def star_with_history(spark: SparkSession, base_dir: str, root: str | None) -> tuple[Star, DataFrame]:
    """The published mart (or one built for this call) and the status periods written beside it."""
    wh = warehouse_at(spark, root)
    star = published_star(spark, base_dir, root) if root else publish_star(spark, base_dir, wh.root)
    return star, kept.build_status_history(star, read_status_changes(spark, base_dir),
                                           read_reference_codes(spark, base_dir), wh)


def build_status_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per employee and period of unchanged status."""
    return star_with_history(spark, base_dir, warehouse)[1]


def net_workforce_growth(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hires and returns less exits per year, with the headcount at both ends."""
    return history.net_workforce_growth(*star_with_history(spark, base_dir, warehouse))


def attrition_rates(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Share of each department's staff that resigned or was terminated, per year."""
    return history.attrition_rates(*star_with_history(spark, base_dir, warehouse))


def attrition_risk(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """How likely every current employee is to leave within the next year."""
    wh = warehouse_at(spark, warehouse)
    return kept.rate_exit_risks(*star_with_history(spark, base_dir, warehouse), wh)


def retention_by_hire_year(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per hire year, how many of those hired are still employed one, two and more years later."""
    return history.retention(star_with_history(spark, base_dir, warehouse)[1])


def remove_replaced_runs(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refreshes the warehouse day by day of delivery and deletes the tables of the runs that were replaced."""
    return kept.refresh_daily(spark, read_extract_files(spark, base_dir), read_reference_codes(spark, base_dir),
                              warehouse_at(spark, warehouse))


def mart_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Keeps a mart per day of deliveries and compares departments between them."""
    marts = kept.MartHistory(spark, warehouse or new_run_dir(spark, "mart-history"))
    kept.keep_daily_marts(spark, read_extract_files(spark, base_dir), read_reference_codes(spark, base_dir), marts)
    return kept.compare_runs(marts, marts.runs())


# Quality ---------------------------------------------------------------------

def clean_layer_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_employee_records(spark, base_dir)
    return quality.clean_layer_checks(raw, clean_rows(raw), read_reference_codes(spark, base_dir))


def mart_checks(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mart validation checks of a fresh build against the clean layer of the same run."""
    raw = read_employee_records(spark, base_dir)
    stats = cleaning_stats(raw)
    cleaned_at = run_timestamp()
    build = mart.build_star(spark, raw, read_reference_codes(spark, base_dir), warehouse_at(spark, warehouse),
                            cleaned_at=cleaned_at, collect_statistics=False, stats=stats)
    clean = apply_cleaning(raw, stats, cleaned_at)
    return quality.mart_checks(build.star.tables, clean, build.star.rows)


def clean_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.constraint_violations(clean_rows(read_employee_records(spark, base_dir)))


def dq_correction_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.correction_totals(clean_rows(read_employee_records(spark, base_dir)))


def dq_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_summary(clean_rows(read_employee_records(spark, base_dir)))


def dq_issue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.issue_summary(clean_rows(read_employee_records(spark, base_dir)))


def dq_correction_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.correction_distribution(clean_rows(read_employee_records(spark, base_dir)))


def salary_imputation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.salary_imputation_audit(read_employee_records(spark, base_dir))


def rating_imputation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.rating_imputation_audit(read_employee_records(spark, base_dir))


def conflicting_employee_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.conflicting_ids(read_employee_records(spark, base_dir))


# Profiling of the raw layer --------------------------------------------------

def profile_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_schema(read_employee_records(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_employee_records(spark, base_dir))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_profile(read_employee_records(spark, base_dir))


def duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_profile(read_employee_records(spark, base_dir))


def department_headcount_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(read_employee_records(spark, base_dir), "department")


def level_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.level_pyramid(read_employee_records(spark, base_dir),
                                   read_reference_codes(spark, base_dir))


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.equal_width_histogram(read_employee_records(spark, base_dir), "age", AGE_BINS)


def tenure_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = profiling.valid_tenure(read_employee_records(spark, base_dir))
    return profiling.equal_width_histogram(valid, "tenure", TENURE_BINS)


def salary_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_employee_records(spark, base_dir)
    return profiling.equal_width_histogram(raw.where(F.col("salary") > 0), "salary", SALARY_BINS)


def raw_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.raw_quantiles(read_employee_records(spark, base_dir))


def age_box_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    box = profiling.box_stats(read_employee_records(spark, base_dir), "age", "department")
    return profiling.rank_by_median(box, "department")


def tenure_box_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = profiling.valid_tenure(read_employee_records(spark, base_dir))
    return profiling.rank_by_median(profiling.box_stats(valid, "tenure", "department"), "department")


def salary_box_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_employee_records(spark, base_dir)
    return profiling.box_by_listed_level(raw.where(F.col("salary") > 0), "salary",
                                         read_reference_codes(spark, base_dir))


def hire_date_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.date_span(read_employee_records(spark, base_dir))


def hires_per_year_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.hires_per_year(read_employee_records(spark, base_dir))


def hiring_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.hiring_heatmap(read_employee_records(spark, base_dir))


def rating_distribution_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.rating_distribution(read_employee_records(spark, base_dir),
                                         read_reference_codes(spark, base_dir))


def rating_mix_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.rating_mix(read_employee_records(spark, base_dir),
                                read_reference_codes(spark, base_dir))


def salary_violations_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.violations_by_group(read_employee_records(spark, base_dir),
                                         F.col("salary") <= 0)


def age_violations_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.violations_by_group(read_employee_records(spark, base_dir),
                                         profiling.raw_age_rule_broken())


def age_experience_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.violation_sample(read_employee_records(spark, base_dir))


def raw_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.preview(read_employee_records(spark, base_dir))


def salary_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_employee_records(spark, base_dir).where(F.col("salary") <= 0)


def raw_key_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.key_findings(read_employee_records(spark, base_dir))


# Reports over the star -------------------------------------------------------

def headcount_salary_by_department(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount and average repaired salary per department, through the star."""
    star = published_star(spark, base_dir, warehouse)
    return reports.headcount_salary_by_department(star)


def kpi_overview(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headline KPIs: headcount, payroll, mean pay, tenure, age, experience, rating, share active."""
    star = published_star(spark, base_dir, warehouse)
    return reports.kpi_overview(star)


def headcount_by_department(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount per department with its share of the workforce."""
    star = published_star(spark, base_dir, warehouse)
    return reports.headcount_by_department(star)


def workforce_by_location(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount per country and city."""
    star = published_star(spark, base_dir, warehouse)
    return reports.workforce_by_location(star)


def workforce_by_level(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Job-level pyramid in business order."""
    star = published_star(spark, base_dir, warehouse)
    return reports.workforce_by_level(star, read_reference_codes(spark, base_dir))


def status_distribution(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount and share per employment status."""
    star = published_star(spark, base_dir, warehouse)
    return reports.status_distribution(star)


def work_mode_distribution(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount and share per work mode."""
    star = published_star(spark, base_dir, warehouse)
    return reports.work_mode_distribution(star)


def age_distribution(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount per five-year age band."""
    star = published_star(spark, base_dir, warehouse)
    return reports.age_distribution(star)


def salary_by_department(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean salary per department, ranked."""
    star = published_star(spark, base_dir, warehouse)
    return reports.salary_by_department(star)


def salary_benchmark_by_level(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount, mean and quartiles of salary per job level."""
    star = published_star(spark, base_dir, warehouse)
    return reports.salary_benchmark_by_level(star)


def salary_by_tenure_band(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean salary per tenure band, every band shown."""
    star = published_star(spark, base_dir, warehouse)
    return reports.salary_by_tenure_band(star)


def payroll_cost_by_department(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Total payroll per department and its share."""
    star = published_star(spark, base_dir, warehouse)
    return reports.payroll_cost_by_department(star)


def performance_distribution(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount and share per rating, with its score."""
    star = published_star(spark, base_dir, warehouse)
    return reports.performance_distribution(star)


def rating_by_department(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Mean rating score per department."""
    star = published_star(spark, base_dir, warehouse)
    return reports.rating_by_department(star)


def hires_over_time(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hires per calendar month, months without hires as zero."""
    star = published_star(spark, base_dir, warehouse)
    return reports.hires_over_time(star)


def hiring_seasonality(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hires per quarter of the year with each quarter's share."""
    star = published_star(spark, base_dir, warehouse)
    return reports.hiring_seasonality(star)


def hires_by_department_year(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hires per year and department with the share within the year."""
    star = published_star(spark, base_dir, warehouse)
    return reports.hires_by_department_year(star)


def hires_by_location_year(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hires per year and location."""
    star = published_star(spark, base_dir, warehouse)
    return reports.hires_by_location_year(star)


def workforce_growth(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hires per year, running total and year-on-year change."""
    star = published_star(spark, base_dir, warehouse)
    return reports.workforce_growth(star)


def level_work_mode_matrix(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount for every job level and work mode pair, zero-filled."""
    star = published_star(spark, base_dir, warehouse)
    return reports.level_work_mode_matrix(star)


def department_scorecard(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per department: headcount, pay, rating, tenure, share active and share corrected."""
    star = published_star(spark, base_dir, warehouse)
    return reports.department_scorecard(star, clean_rows(read_employee_records(spark, base_dir)))


def high_performers(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    return reports.high_performers(published_star(spark, base_dir, warehouse), HIGH_PERFORMER_SCORE)


def star_query(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Headcount, payroll and mean pay of active staff by department and job level."""
    star = published_star(spark, base_dir, warehouse)
    return reports.star_query(
        star,
        {"headcount": F.count(F.lit(1)), "total_salary": F.sum("salary"),
         "avg_salary": mean("salary")},
        by=["department_name", "job_level_name"],
        filters={"status_name": "Active"},
    )
