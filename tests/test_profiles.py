"""Profiles and quality reports of a few made-up rows, with values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rosterhouse.operators import profiling, quality
from rosterhouse.operators.cleaning import clean_employees
from rosterhouse.operators.constraints import GateError, enforce
from rosterhouse.plans.ingest import clean_gates
from rosterhouse.schemas import RAW_SCHEMA
from rosterhouse.sources import sinks


def person(emp, dept, salary, age=40, years=5, rating="Good", level="Mid"):
    return (emp, "Name", dept, "Title", "2020-01-01", rating, years, "Active", "Remote",
            None if salary is None else Decimal(salary), 2020, "Land", "Town", age, level)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([
        person("A", "Sales", "100.00"), person("A", "Sales", "100.00"),     # an exact repeat
        person("B", "Sales", "200.00", years=-1), person("C", "Sales", "-5.00", rating=None),
        person("D", "Legal", "0.00", age=20), person("E", None, "400.00", age=None), person(None, "Legal", None),
    ], RAW_SCHEMA)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_describe_numeric(raw):
    got = {r["column_name"]: r for r in profiling.describe_numeric(raw).collect()}
    assert tuple(got["salary"])[1:] == (6, 132.5, 151.45, -5.0, 25.0, 100.0, 175.0, 400.0)
    assert tuple(got["age"])[1:] == (6, 36.67, 8.16, 20.0, 40.0, 40.0, 40.0, 40.0)


def test_key_findings_and_quantiles(raw):
    found = {r["metric"]: (r["value"], r["pct"]) for r in profiling.key_findings(raw).collect()}
    assert found["Total Records"] == (7, None) and found["Unique Employees"] == (5, None)
    assert found["Median Salary (valid)"] == (150, None)
    assert found["Negative Salaries"] == (2, pytest.approx(200 / 7))
    q = profiling.raw_quantiles(raw).first()
    assert (q["median_age"], q["median_valid_salary"]) == (40, 150)


def test_box_ignores_missing_groups(raw):
    box = profiling.box_stats(raw, "salary", "department").orderBy("department")
    assert rows(box, "department", "n", "q1", "median", "q3", "outliers") == [
        ("Legal", 1, 0.0, 0.0, 0.0, 0), ("Sales", 4, 73.75, 100.0, 125.0, 1)]


def test_salary_audit_names_the_median_used(raw):
    assert rows(quality.salary_imputation_audit(raw)) == [
        ("Legal", "Mid", 1, 0, 150.0, "global"), ("Sales", "Mid", 1, 3, 100.0, "group")]


def test_corrections(raw):
    clean = clean_employees(raw)
    # A NULL age or salary leaves the number of corrections unknown.
    assert rows(quality.correction_distribution(clean)) == [(None, 2), (0, 2), (1, 1), (2, 2)]


def test_strict_gate_refuses_missing_and_repeated_ids(raw):
    clean = clean_employees(raw)
    enforce(clean_gates(raw, clean))
    with pytest.raises(GateError) as refused:
        enforce(clean_gates(raw, clean, strict=True))
    assert sorted((rule, n) for _, rule, n in refused.value.failures) == [
        ("employee_id not null", 1), ("unique (employee_id)", 2)]


def test_inferred_types_and_header_names(spark, tmp_path):
    files = spark.createDataFrame([("a.csv", "Name,Age,Pay\nBo,35,1.5\n"), ("b.csv", "Name,Age,Pay\n\"Li, Jr\",40,2\n")],
                                  "file_name string, content string")
    got = sinks.read_extracts_inferred(spark, files, str(tmp_path / "csv"))
    assert dict(got.dtypes) == {"file_name": "string", "Name": "string", "Age": "int", "Pay": "double"}
    assert sorted(rows(got, "Name", "Age", "Pay")) == [("Bo", 35, 1.5), ("Li, Jr", 40, 2.0)]
