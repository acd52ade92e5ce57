"""Mart build: quarantine reasons, gates that fire, safe publishing and counting laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterhouse.operators import quality, reports
from rosterhouse.operators.cleaning import cleaning_stats, run_timestamp
from rosterhouse.operators.constraints import GateError
from rosterhouse.operators.star import REQUIRED_COLUMNS, classify_rows, distinct_with_conflicts
from rosterhouse.plans.mart import MART, build_star, dimension_gate, fact_gate
from rosterhouse.schemas import RAW_COLUMNS, RAW_SCHEMA
from rosterhouse.sources.tables import read_employee_records, read_reference_codes
from rosterhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir

AT = dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc)
CODES = [("job_level", "Director", 1, None), ("job_level", "Senior", 2, None), ("job_level", "Mid", 3, None),
         ("job_level", "Junior", 4, None), ("performance_rating", "Excellent", 1, 4),
         ("performance_rating", "Good", 2, 3), ("performance_rating", "Satisfactory", 3, 2),
         ("performance_rating", "Needs Improvement", 4, 1)]


def row(emp, dept="Sales", level="Mid", rating="Good", status="Active", salary="50000.00", year=2020,
        city="Town"):
    return (emp, "Name", dept, "Title", "2020-01-01", rating, 5, status, "Remote",
            Decimal(salary), year, "Land", city, 30, level)


# Made-up rows: one clean row per rule the quarantine tests, plus repeats.
ROWS = [
    row("A1"), row("A1"),                         # an exact repeat counts once
    row("A2", dept="sales"),                       # a label variant is its own member
    row("A3", level="Intern"),                     # unlisted level still publishes
    row(None),                                     # null_id
    row("C1"), row("C1", year=2021),               # conflicting_id (differ only in raw year)
    row("N1", dept=None),                          # null_value
    row("R1", rating="Outstanding"),               # unknown_rating
    row("L1", status="S" * 21),                    # too_long
    row("E" * 21),                                 # too_long id
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    codes = spark.createDataFrame(CODES, "list_name string, code string, position int, score smallint")
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    return raw, codes, wh, build_star(spark, raw, codes, wh, cleaned_at=AT)


def test_quarantine_reasons(small):
    *_, build = small
    got = sorted(((r["employee_id"] or ""), r["reason"]) for r in build.star.quarantine.collect())
    assert got == sorted([("", "null_id"), ("C1", "conflicting_id"), ("C1", "conflicting_id"),
                          ("N1", "null_value"), ("R1", "unknown_rating"), ("L1", "too_long"),
                          ("E" * 21, "too_long")])


def test_fact_and_dimensions(small):
    *_, build = small
    star = build.star
    assert sorted(r["employee_id"] for r in star.fact.collect()) == ["A1", "A2", "A3"]
    assert [tuple(r) for r in star["dim_department"].orderBy("department_key").collect()] == [
        (1, "Sales"), (2, "sales")]
    assert [r["job_level_name"] for r in star["dim_job_level"].orderBy("job_level_key").collect()] == [
        "Intern", "Mid"]
    assert star["dim_date"].count() == 1


def test_distinct_rows_equal_fact_plus_quarantine(small):
    raw, *_, build = small
    assert raw.distinct().count() == build.star.fact.count() + build.star.quarantine.count()


def test_published_tables_are_readable(small):
    _, _, wh, build = small
    assert wh.read(MART, "fact_employee").count() == 3
    assert wh.read(MART, "mart_column_statistics").where("table_name = 'fact_employee'").count() == 12


def test_orphan_check_fires_when_member_removed(small):
    *_, build = small
    tables = dict(build.star.tables)
    tables["dim_department"] = tables["dim_department"].where("department_name <> 'sales'")
    checks = {r["check_name"]: r for r in quality.mart_checks(tables, build.star.fact).collect()}
    assert checks["Orphan department_key"]["cnt"] == 1
    assert checks["Orphan department_key"]["status"] == "FAIL"
    assert checks["Orphan job_level_key"]["status"] == "PASS"


def test_gates_fire_on_bad_mart(small, spark):
    *_, build = small
    star = build.star
    bad_dim = star["dim_status"].union(star["dim_status"])
    broken = type(star)(dict(star.tables, dim_status=bad_dim), star.quarantine, star.rows)
    rules = {(r["table_name"], r["rule"]): r["violations"] for r in dimension_gate(broken).collect()}
    assert rules[("dim_status", "key unique")] == 1
    fact_nulls = star.fact.withColumn("salary", F.lit(None).cast("decimal(10,2)"))
    broken = type(star)(dict(star.tables, fact_employee=fact_nulls), star.quarantine, star.rows)
    rules = {r["rule"]: r["violations"] for r in fact_gate(broken).collect()}
    assert rules["salary not null"] == 3


def test_failed_gate_keeps_previous_mart(small, spark, monkeypatch):
    raw, codes, wh, build = small
    import rosterhouse.plans.mart as mart

    def failing(star):
        return [spark.createDataFrame([("fact_employee", "forced", 1)],
                                      "table_name string, rule string, violations bigint")]
    monkeypatch.setattr(mart, "mart_gates", failing)
    with pytest.raises(GateError):
        mart.build_star(spark, raw.limit(2), codes, wh, cleaned_at=AT)
    assert wh.read(MART, "fact_employee").count() == 3


def test_reports_agree_with_fact(spark, tmp_path_factory):
    raw = read_employee_records(spark, data_dir("sf0.001"))
    codes = read_reference_codes(spark, data_dir("sf0.001"))
    star = build_star(spark, raw, codes, Warehouse(spark, str(tmp_path_factory.mktemp("wh2"))),
                      collect_statistics=False).star
    n = star.fact.count()
    assert sum(r["headcount"] for r in reports.headcount_by_department(star).collect()) == n
    assert sum(r["hires"] for r in reports.hires_over_time(star).collect()) == n
    assert sum(r["headcount"] for r in reports.level_work_mode_matrix(star).collect()) == n
    assert sum(r["headcount"] for r in reports.salary_by_tenure_band(star).collect()) == n
    shares = [r["share_pct"] for r in reports.status_distribution(star).collect()]
    assert abs(sum(shares) - 100) < 1e-9
    growth = reports.workforce_growth(star).collect()
    assert growth[-1]["cumulative_hires"] == n
    filtered = reports.star_query(star, {"n": F.count(F.lit(1))}, ["department_name"],
                                  {"status_name": "Active"}).collect()
    assert sum(r["n"] for r in filtered) == star.fact.join(
        star["dim_status"].where("status_name = 'Active'"), "status_key").count()


def test_published_tables_register_in_catalog(small, spark):
    from rosterhouse.sources.catalog import register_published
    _, _, wh, _ = small
    names = register_published(spark, wh, prefix="t_", analyze=True)
    assert "t_mart.fact_employee" in names
    assert spark.sql("SELECT count(*) FROM t_mart.fact_employee").first()[0] == 3
    stats = [r for r in spark.sql("DESCRIBE EXTENDED t_mart.fact_employee").collect()
             if r[0] == "Statistics"]
    assert stats and "rows" in stats[0][1]
    again = register_published(spark, wh, prefix="t_")
    assert set(again) == set(names)


def test_hires_by_period_grains_agree(spark, tmp_path_factory):
    raw = read_employee_records(spark, data_dir("sf0.001"))
    codes = read_reference_codes(spark, data_dir("sf0.001"))
    star = build_star(spark, raw, codes, Warehouse(spark, str(tmp_path_factory.mktemp("wh3"))),
                      collect_statistics=False).star
    n = star.fact.count()
    for grain in ("year", "quarter", "month"):
        assert sum(r["hires"] for r in reports.hires_by_period(star, grain).collect()) == n


def test_hot_id_is_spread_over_tasks(spark):
    """Most rows share a placeholder id, as a source system may write for employees without one."""
    rows = [row("", salary=str(i)) for i in range(2000)] + [row(f"B{i}") for i in range(50)] + [row("B1"), row("B2", dept=None), row(None), row(None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(4)
    found = distinct_with_conflicts(raw)
    flagged = {(r.employee_id, r._conflict) for r in found.collect()}
    assert flagged == {("", True), ("B2", True), (None, False), *((f"B{i}", False) for i in range(50) if i != 2)}
    assert found.count() == 2000 + 50 + 1 + 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(employee_id" not in plan.split("BroadcastExchange")[0]


def test_classified_rows_hold_only_what_the_mart_needs(spark):
    raw, codes = (read(spark, data_dir("sf0.001")) for read in (read_employee_records, read_reference_codes))
    rows = classify_rows(raw, codes, cleaning_stats(raw), run_timestamp())
    assert rows.columns == ["employee_id", *REQUIRED_COLUMNS, "reason", *[f"raw_{c}" for c in RAW_COLUMNS]]
