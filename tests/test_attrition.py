"""Exit risks against a regression solved directly by Newton's method."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from rosterhouse.operators.attrition import CATEGORIES, exit_risks, staff_of_year
from rosterhouse.operators.star import Star

D = dt.date
SCHEMA = ("employee_id string, department_name string, job_level_name string, hired_on date, log_salary double, "
          + ", ".join(f"{c} int" for c in CATEGORIES) + ", at_start boolean, at_end boolean, left boolean")


def made_up_staff(n=900, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        keys = [int(k) for k in rng.integers(1, [6, 5, 8, 4, 5])]
        hired = D(2005, 1, 1) + dt.timedelta(days=int(rng.integers(0, 7600)))
        salary = float(np.log(rng.uniform(30_000, 200_000)))
        left = bool(rng.random() < 1 / (1 + np.exp(2 - 0.4 * keys[0] + 0.05 * (2025 - hired.year))))
        rows.append((f"E{i}", f"D{keys[0]}", f"L{keys[1]}", hired, salary, *keys, i % 10 > 0, not left, left))
    # A label that nobody had whom the model learns from.
    rows.append(("new", "D9", "L1", D(2026, 5, 1), 11.0, 9, 1, 1, 1, 1, False, True, False))
    return rows


def features(rows, day):
    flags = [[(c, r[5 + c]) for c in range(len(CATEGORIES))] for r in rows]
    labels = [(c, k) for c in range(len(CATEGORIES)) for k in range(1, 10)]
    return np.array([[1, (day - r[3]).days / 365.25, r[4], *[float(x in f) for x in labels]] for r, f in zip(rows, flags)])


def solve(x, y):
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ beta)
    return beta


def test_risks_equal_the_direct_solution(spark):
    rows = made_up_staff()
    learned, current = [r for r in rows if r[10]], [r for r in rows if r[11]]
    beta = solve(features(learned, D(2025, 12, 31)), np.array([float(r[12]) for r in learned]))
    wanted = 1 / (1 + np.exp(-features(current, D(2026, 12, 31)) @ beta))
    got = {r["employee_id"]: r["exit_risk"] for r in exit_risks(spark.createDataFrame(rows, SCHEMA), 2026).collect()}
    assert len(got) == len(current)
    error = max(abs(got[r[0]] - w) for r, w in zip(current, wanted))
    assert error < 1e-7, error


@pytest.mark.parametrize("left", [False, True])
def test_everybody_or_nobody_left(spark, left):
    rows = [(*r[:11], True, left) for r in made_up_staff(20)]
    assert {r["exit_risk"] for r in exit_risks(spark.createDataFrame(rows, SCHEMA), 2026).collect()} == {float(left)}


def test_who_counts(spark):
    """A stays, B leaves and returns, C left before the year, D is hired in it, E leaves on its last day."""
    periods = spark.createDataFrame([
        ("A", "Active", D(2020, 1, 1), None), ("B", "Active", D(2020, 1, 1), D(2026, 2, 28)), ("B", "Resigned", D(2026, 3, 1), D(2026, 4, 30)),
        ("B", "On Leave", D(2026, 5, 1), None), ("C", "Active", D(2020, 1, 1), D(2025, 12, 30)), ("C", "Terminated", D(2025, 12, 31), None),
        ("D", "Active", D(2026, 1, 1), None), ("E", "Active", D(2020, 1, 1), D(2026, 12, 30)), ("E", "Resigned", D(2026, 12, 31), None),
    ], "employee_id string, status string, valid_from date, valid_to date")
    fact = spark.createDataFrame([(e, 1, 1, 1, 20200101, 1, 1, 100.0) for e in "ABCDE"],
                                 "employee_id string, department_key int, job_level_key int, location_key int, hire_date_key int, "
                                 "performance_rating_key int, work_mode_key int, salary double")
    star = Star({"fact_employee": fact, "dim_department": spark.createDataFrame([(1, "Sales")], "department_key int, department_name string"),
                 "dim_job_level": spark.createDataFrame([(1, "Mid")], "job_level_key int, job_level_name string"),
                 "dim_location": spark.createDataFrame([(1, "Land", "Town")], "location_key int, country string, city string"),
                 "dim_date": spark.createDataFrame([(20200101, D(2020, 1, 1))], "date_key int, full_date date")}, quarantine=None)
    got = {r["employee_id"]: (r["at_start"], r["at_end"], r["left"]) for r in staff_of_year(star, periods, 2026).collect()}
    assert got == {"A": (True, True, False), "B": (True, True, True), "D": (False, True, False), "E": (True, False, True)}
