"""Cleaning rules on hand-worked rows, and the strict hire-date parse."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

import pytest

from rosterhouse.functions.quantiles import interpolate, median_histogram, quantile_aggs
from rosterhouse.operators.cleaning import SALARY_GROUP, clean_employees, cleaning_stats, positive_salary_steps
from rosterhouse.schemas import RAW_SCHEMA

CLEANED_AT = dt.datetime(2027, 1, 5, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)


def raw_row(emp, dept, level, hire, rating, exp, salary, age):
    return (emp, "Name", dept, "Title", hire, rating, exp, "Active", "Remote",
            None if salary is None else Decimal(salary), 2020, "Land", "Town", age, level)


EDGE_ROWS = [
    raw_row("E1", "Sales", "Junior", "2020-01-01", "Good", 2, "50002.59", 30),
    raw_row("E2", "Sales", "Junior", "2021-06-15", "Excellent", 3, "50002.74", 25),
    raw_row("E3", "Sales", "Junior", "2024-02-29", None, -5, "-99932.00", 21),
    raw_row("E4", "IT", "Director", "2008-03-15", "Satisfactory", 20, "0.00", 41),
    raw_row("E5", "IT", "Mid", "2026-12-31", "Good", 5, "80000.00", 40),
    raw_row("E6", "IT", "Mid", "2027-01-18", "Good", 5, None, 40),
    raw_row("E7", None, "Senior", "2027-01-19", None, 10, "-1.00", 35),
    raw_row("E8", "IT", "Senior", "2015-09-01", "Needs Improvement", None, "1000000.01", 17),
]

# id: rating, experience, salary, age, tenure, was_corrected, correction_count
EXPECTED = {
    "E1": ("Good", 2, 50002.59, 30, "7.0", False, 0),
    "E2": ("Excellent", 3, 50002.74, 25, "5.5", False, 0),
    "E3": ("Excellent", 0, 50002.665, 22, "2.8", True, 4),
    "E4": ("Satisfactory", 20, 65001.37, 42, "18.8", True, 2),
    "E5": ("Good", 5, 80000.00, 40, "0.0", False, 0),
    "E6": ("Good", 5, None, 40, "0.0", None, None),
    "E7": (None, 10, 65001.37, 35, "-0.1", True, 2),
    "E8": ("Needs Improvement", None, 1000000.01, 17, "11.3", None, None),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    raw = spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)
    return {r["employee_id"]: r for r in clean_employees(raw, CLEANED_AT).collect()}


def test_edge_rows(cleaned):
    for emp, (rating, exp, salary, age, tenure, corrected, count) in EXPECTED.items():
        r = cleaned[emp]
        assert r["performance_rating"] == rating, emp
        assert r["experience_years"] == exp, emp
        if salary is None:
            assert r["salary"] is None, emp
        else:
            assert math.isclose(r["salary"], salary, abs_tol=1e-6), emp
        assert r["age"] == age, emp
        assert r["tenure_years"] == Decimal(tenure), emp
        assert r["was_corrected"] == corrected, emp
        assert r["correction_count"] == count, emp
        assert r["cleaned_at"] == CLEANED_AT.replace(tzinfo=None) or r["cleaned_at"].tzinfo is None


def test_flags_of_all_repairs(cleaned):
    e3 = cleaned["E3"]
    assert (e3["was_exp_corrected"], e3["was_salary_corrected"], e3["was_age_corrected"],
            e3["was_rating_imputed"]) == (True, True, True, True)
    assert cleaned["E8"]["was_age_corrected"] is None


def test_columns_in_order(spark):
    raw = spark.createDataFrame(EDGE_ROWS[:1], RAW_SCHEMA)
    cols = clean_employees(raw, CLEANED_AT).columns
    assert cols[:5] == ["employee_id", "full_name", "department", "job_title", "hire_date"]
    assert cols[-1] == "cleaned_at" and len(cols) == 23 and "year" not in cols


def test_bad_hire_date_fails(spark):
    raw = spark.createDataFrame([raw_row("X1", "Sales", "Junior", "2024-02-30", "Good", 2, "1.00", 30)],
                                RAW_SCHEMA)
    with pytest.raises(Exception, match="hire date does not parse"):
        clean_employees(raw, CLEANED_AT).collect()


def test_cleaning_twice_changes_nothing(spark):
    raw = spark.createDataFrame(EDGE_ROWS[:5], RAW_SCHEMA)
    once = clean_employees(raw, CLEANED_AT)
    again_input = once.selectExpr(
        "employee_id", "full_name", "department", "job_title", "cast(hire_date as string) hire_date",
        "performance_rating", "experience_years", "status", "work_mode",
        "cast(round(salary, 2) as decimal(10,2)) salary", "hire_year as year", "country", "city", "age",
        "job_level")
    twice = {r["employee_id"]: r for r in clean_employees(again_input, CLEANED_AT).collect()}
    for r in once.collect():
        assert twice[r["employee_id"]]["was_corrected"] is False
        assert twice[r["employee_id"]]["age"] == r["age"]


def test_medians_count_only_values_near_the_middle(spark):
    rows = [raw_row(f"E{i}", "Sales" if i % 3 else "Finance", "Mid" if i % 2 else None, "2020-01-01", "Good", 1, f"{1000 + i * 37}.{i % 100:02d}", 40)
            for i in range(3001)]
    # The middle two values of this group lie far apart.
    rows += [raw_row(f"F{i}", "Legal", "Mid", "2020-01-01", "Good", 1, salary, 40) for i, salary in enumerate(("0.01", "10.00", "90000.00", "99999999.99"))]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    near = median_histogram(raw, "salary", positive_salary_steps(raw))
    assert near.count() < 150
    values = [float(r[9]) for r in rows]
    assert interpolate(near.groupBy().agg(*quantile_aggs({"m": 0.5})), {"m": 0.5}).first()["m"] == pytest.approx(statistics.median(values))
    stats = cleaning_stats(raw)
    assert stats.global_median == pytest.approx(statistics.median(values))
    found = {(r["department"], r["job_level"]): r["group_median"] for r in stats.group_medians.collect()}
    groups = {(r[2], r[14]) for r in rows if r[14]}
    assert found.keys() == groups and SALARY_GROUP == ("department", "job_level")
    for g in groups:
        assert found[g] == pytest.approx(statistics.median(float(r[9]) for r in rows if (r[2], r[14]) == g))
