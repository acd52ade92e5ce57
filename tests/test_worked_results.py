"""Reports and checks against results worked out by hand for a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterhouse.operators import quality, reports
from rosterhouse.plans.mart import build_correction_log, build_star
from rosterhouse.schemas import CLEAN_SCHEMA, RAW_SCHEMA
from rosterhouse.sources.warehouse import Warehouse
from tests.test_star import CODES


def person(emp, dept, level, hired, rating, salary, age, mode, status="Active", experience=5):
    return (emp, "Name", dept, "Title", hired, rating, experience, status, mode, Decimal(salary), 2020, "Land", "Town", age, level)


PEOPLE = [
    person("E1", "Sales", "Mid", "2020-01-15", "Good", 40000, 30, "Remote"),
    person("E2", "Sales", "Mid", "2020-05-01", "Excellent", 60000, 34, "Hybrid"),
    person("E3", "Sales", "Senior", "2021-01-01", "Good", 50000, 35, "Remote", "Resigned"),
    person("E4", "Legal", "Director", "2021-02-01", "Excellent", 100000, 61, "On-site"),
    person("E5", "Legal", "Intern", "2021-11-01", "Satisfactory", 50000, 29, "Remote"),
]
DAYS = (dt.date(2021, 11, 1) - dt.date(2020, 1, 15)).days + 1

REPORTS = {
    reports.headcount_by_department: [("Legal", 2, 40.0), ("Sales", 3, 60.0)],
    reports.work_mode_distribution: [("Hybrid", 1, 20.0), ("On-site", 1, 20.0), ("Remote", 3, 60.0)],
    reports.status_distribution: [("Active", 4, 80.0), ("Resigned", 1, 20.0)],
    reports.age_distribution: [(25, "25-29", 1), (30, "30-34", 2), (35, "35-39", 1), (60, "60-64", 1)],
    reports.salary_by_department: [("Legal", 2, 75000.0, 1), ("Sales", 3, 50000.0, 2)],
    reports.salary_benchmark_by_level: [("Director", 1, *[100000.0] * 4), ("Intern", 1, *[50000.0] * 4),
                                        ("Mid", 2, 50000.0, 45000.0, 50000.0, 55000.0), ("Senior", 1, *[50000.0] * 4)],
    reports.payroll_cost_by_department: [("Legal", Decimal("150000.00"), 50.0), ("Sales", Decimal("150000.00"), 50.0)],
    reports.performance_distribution: [("Excellent", 4, 2, 40.0), ("Good", 3, 2, 40.0), ("Satisfactory", 2, 1, 20.0)],
    reports.rating_by_department: [("Legal", 2, 3.0), ("Sales", 3, pytest.approx(10 / 3))],
    reports.high_performers: [("E2", "Sales", "Mid", "Excellent", Decimal("60000.00")), ("E4", "Legal", "Director", "Excellent", Decimal("100000.00"))],
    reports.hiring_seasonality: [(1, 3, 60.0), (2, 1, 20.0), (3, 0, 0.0), (4, 1, 20.0)],
    reports.hires_by_location_year: [(2020, "Land", "Town", 2), (2021, "Land", "Town", 3)],
    reports.workforce_by_location: [("Land", "Town", 5)],
    reports.mart_table_counts: [("Dimensions", name, n) for name, n in (
        ("dim_date", DAYS), ("dim_department", 2), ("dim_job_level", 4), ("dim_location", 1), ("dim_performance_rating", 3),
        ("dim_status", 2), ("dim_work_mode", 3), ("fact_employee", 5))],
}


def code_table(spark):
    return spark.createDataFrame(CODES, "list_name string, code string, position int, score smallint")


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    raw = spark.createDataFrame(PEOPLE, RAW_SCHEMA)
    return build_star(spark, raw, code_table(spark), Warehouse(spark, str(tmp_path_factory.mktemp("wh"))), collect_statistics=False).star


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report(star, report):
    assert sorted(map(tuple, report(star).collect())) == REPORTS[report]


def test_level_pyramid_lists_unlisted_levels_last(spark, star):
    got = [tuple(r) for r in reports.workforce_by_level(star, code_table(spark)).collect()]
    assert got == [("Director", 1, 1), ("Senior", 2, 1), ("Mid", 3, 2), ("Intern", None, 1)]


def test_every_clean_layer_check_fires(spark):
    def clean(**values):
        return tuple(values.get(f.name) for f in CLEAN_SCHEMA)

    rows = [clean(employee_id="A", department="Sales", job_level="Mid", salary=-5.0, age=20, experience_years=5, performance_rating="Good",
                  hire_date=dt.date(2020, 1, 1), hire_year=2021, tenure_years=Decimal("-0.1"), was_salary_corrected=True, was_corrected=True),
            clean(employee_id="A", job_level="Intern", salary=2e6, experience_years=-1, hire_date=dt.date(2027, 2, 1), hire_year=2027,
                  tenure_years=Decimal("1.0"), was_exp_corrected=False),
            clean(age=40, experience_years=3), clean(employee_id="B", department="Sales", job_level="Mid", salary=1.0, age=40)]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in quality.clean_layer_checks(spark.range(5), df, code_table(spark)).collect()}
    ids = "Unique employee_ids"
    assert (got["Row count - raw"], got["Row count - clean"], got[ids]) == ((5, None, "FAIL"), (4, None, "FAIL"), (2, None, "FAIL"))
    for label, n in {"Negative salaries": 1, "Age/Exp violations": 1, "Negative tenure": 1, "Negative experience": 1}.items():
        assert got[label] == (n, 25.0, "FAIL"), label
    for label, n in {"NULL - employee_id": 1, "NULL - department": 2, "NULL - job_level": 1, "NULL - salary": 1, "NULL - age": 1,
                     "NULL - performance_rating": 3, "NULL - hire_date": 2, "Invalid job_level": 1, "Salary < 0": 1, "Salary > 1M": 1,
                     "future_hire_dates": 1, "invalid_hire_year": 1}.items():
        assert got[label] == (n, None, "FAIL"), label
    issues = [tuple(r) for r in quality.issue_summary(df).collect()]
    assert [r[1:] for r in issues] == [(0, 0.0), (1, 25.0), (0, 0.0), (0, 0.0), (1, 25.0)]


def test_mean_tenure_is_rounded_once(spark):
    tenure = F.when(F.col("id") < 124_990, 8.5).otherwise(8.4).cast("decimal(5,1)")  # the mean is 8.449996
    rows = spark.range(250_000).select(F.lit("A").alias("employee_id"), F.lit("Sales").alias("department"), F.lit("Mid").alias("job_level"),
                                       F.lit(2020).alias("hire_year"), tenure.alias("tenure_years"))
    assert {r.metric: r.value for r in quality.clean_summary(rows).collect()} == {
        "SUMMARY": "250000", "Unique employees": "1", "Departments": "1", "Job levels": "1", "Min hire year": "2020", "Max hire year": "2020",
        "Min tenure": "8.4", "Max tenure": "8.5", "Avg tenure": "8.4"}
    empty = {r.metric: r.value for r in quality.clean_summary(rows.where("false")).collect()}
    assert empty["SUMMARY"] == "0" and empty["Avg tenure"] is None
    minus = rows.limit(2).withColumn("tenure_years", F.lit("-0.1").cast("decimal(5,1)"))
    assert {r.metric: r.value for r in quality.clean_summary(minus).collect()}["Avg tenure"] == "-0.1"


def test_correction_log_has_each_repair_once(spark, tmp_path):
    people = [*PEOPLE, person("F1", "Sales", "Mid", "2020-01-01", None, -7, 20, "Remote", experience=-3),
              person("F2", None, "Mid", "2020-01-01", "Good", 0, 40, "Remote")]
    raw = spark.createDataFrame([*people, people[5]], RAW_SCHEMA)
    got = sorted(map(tuple, build_correction_log(spark, raw, code_table(spark), Warehouse(spark, str(tmp_path))).collect()))
    assert got == [("F1", "age", "20", "22"), ("F1", "experience_years", "-3", "0"), ("F1", "performance_rating", None, "Good"),
                   ("F1", "salary", "-7.00", "50000.00")]
