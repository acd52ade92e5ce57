"""Expected pay against a direct regression, conformed labels, and the dashboard's figures."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from rosterhouse.operators.dashboard import PAGES, dashboard_figures
from rosterhouse.operators.labels import conformed_labels, with_conformed_labels
from rosterhouse.operators.pay import pay_review
from rosterhouse.plans.mart import build_star
from rosterhouse.schemas import RAW_SCHEMA
from rosterhouse.sources.warehouse import Warehouse

CODES = [("performance_rating", "Good", 1, 3), ("job_level", "Mid", 1, None), ("department", "Human Resources", 1, None)]


def code_table(spark):
    return spark.createDataFrame(CODES, "list_name string, code string, position int, score smallint")


def person(i, dept, level, city, years, salary):
    return (f"E{i}", "Name", dept, "Title", f"20{10 + i % 9}-01-01", "Good", years, "Active", "Remote",
            Decimal(salary), 2020, "Land", city, 60, level)


@pytest.fixture(scope="module")
def people():
    rng = random.Random(5)
    rows = [person(i, rng.choice(["Sales", "Legal", "IT"]), rng.choice(["Mid", "Senior"]), rng.choice(["Ash", "Birch"]),
                   rng.randint(0, 30), rng.randint(20_000, 200_000)) for i in range(60)]
    return rows + [person(60, "Sales", "Mid", "Elm", 3, 71_000)]   # the only one in Elm


@pytest.fixture(scope="module")
def star(spark, people, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("pay")))
    return build_star(spark, spark.createDataFrame(people, RAW_SCHEMA), code_table(spark), wh, collect_statistics=False).star


def test_pay_review_is_the_least_squares_fit(star, people):
    kinds = [sorted({(k, p[k]) for p in people}) for k in (2, 14, 12)]
    labels = [label for kind in kinds for label in kind]
    design = np.array([[1, p[6], *[p[k] == v for k, v in labels]] for p in people], dtype=float)
    logs = np.log([float(p[9]) for p in people])
    fitted = np.exp(design @ np.linalg.lstsq(design, logs, rcond=None)[0])
    got = {r["employee_id"]: r for r in pay_review(star).collect()}
    assert len(got) == len(people)
    for p, expected in zip(people, fitted):
        assert got[p[0]]["expected_salary"] == pytest.approx(expected, rel=1e-9)
    assert got["E60"]["pay_ratio"] == pytest.approx(1, abs=1e-9)
    assert sum(math.log(r["pay_ratio"]) for r in got.values()) == pytest.approx(0, abs=1e-8)


def test_dashboard(star, spark):
    rows = dashboard_figures(star, code_table(spark)).collect()
    cells = {(r["page"], r["report"], r["member"], r["member_2"], r["measure"]): r["value"] for r in rows}
    assert len(cells) == len(rows)
    assert {(r["page"], r["report"]) for r in rows} == {(p, n) for p, names in PAGES.items() for n in names}
    assert cells["HR Overview", "kpi_overview", "", "", "headcount"] == 61
    assert cells["Workforce Analysis", "workforce_by_location", "Land", "Elm", "headcount"] == 1
    assert sum(v for k, v in cells.items() if k[1] == "hires_by_department_year" and k[4] == "hires") == 61


def test_conformed_labels(spark):
    def staff(*departments):
        return [person(i, d, "Mid", "Ash", 1, 1) for i, d in enumerate(departments)]

    raw = spark.createDataFrame(staff(
        "Sales", "Sales", "sales", " SÁLES ", "human  resources", "human  resources", "Human Resources",
        "it", "IT", "I T", "", None), RAW_SCHEMA)
    labels = conformed_labels(raw, code_table(spark))
    got = {r["label"]: (r["rows"], r["conformed_label"]) for r in labels.where("column_name = 'department'").collect()}
    assert got == {"Sales": (2, "Sales"), "sales": (1, "Sales"), " SÁLES ": (1, "Sales"),
                   "human  resources": (2, "Human Resources"), "Human Resources": (1, "Human Resources"),
                   "it": (1, "IT"), "IT": (1, "IT"), "I T": (1, "I T"), "": (1, "")}
    rows = with_conformed_labels(raw, labels)
    assert rows.columns == raw.columns and rows.count() == 12
    again = conformed_labels(rows, code_table(spark))
    assert again.where("label != conformed_label").count() == 0
