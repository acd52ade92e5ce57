"""Status periods, the year-end counts taken from them, and marts kept per delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from threading import Barrier

import pytest

from rosterhouse.operators.history import attrition_rates, net_workforce_growth, retention
from rosterhouse.plans.mart import build_star
from rosterhouse.schemas import RAW_COLUMNS

D = dt.date
CODES = [("performance_rating", "Good", 1, 3), *[("status", s, i, None) for i, s in enumerate(
    ("Active", "Resigned", "Terminated", "On Leave"))]]


def code_table(spark):
    return spark.createDataFrame(CODES, "list_name string, code string, position int, score smallint")


def person(emp, dept, hired):
    return (emp, "Name", dept, "Title", hired, "Good", 5, "Active", "Remote", Decimal("50000.00"), 2020, "Land",
            "Town", 30, "Mid")


def extract(*people):
    return "\n".join([",".join(RAW_COLUMNS), *[",".join(map(str, p)) for p in people]]) + "\n"


def test_retention_on_anniversaries(spark):
    """A is hired on 29 February, leaves on 28 February 2022 and is back a year later; B leaves the day after an anniversary."""
    periods = spark.createDataFrame([
        ("A", "Active", D(2020, 2, 29), D(2022, 2, 27)), ("A", "Resigned", D(2022, 2, 28), D(2023, 2, 27)), ("A", "On Leave", D(2023, 2, 28), None),
        ("B", "Active", D(2020, 6, 1), D(2021, 6, 1)), ("B", "Terminated", D(2021, 6, 2), None), ("C", "Active", D(2024, 1, 1), None),
    ], "employee_id string, status string, valid_from date, valid_to date")
    assert [tuple(r) for r in retention(periods, 2024).collect()] == [
        (2020, 1, 2, 2, 100.0), (2020, 2, 2, 0, 0.0), (2020, 3, 2, 1, 50.0), (2020, 4, 2, 1, 50.0)]


def two_days(spark):
    """Made-up deliveries of one employee each."""
    return spark.createDataFrame([
        (f"{day}.csv", dt.datetime(2026, 12, day, 9), extract(person(f"E{day}", "Sales", "2020-03-01"))) for day in (1, 2)],
        "file_name string, received_at timestamp, content string")


def meeting(monkeypatch, module):
    """Lets the mart builds of a module start only when two of them are under way."""
    both = Barrier(2, timeout=60)

    def build(*args, **options):
        both.wait()
        return build_star(*args, **options)

    monkeypatch.setattr(module, "build_star", build)
