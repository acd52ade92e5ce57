"""Jobs over a warehouse that stays, with report values worked out by hand."""

from __future__ import annotations

import os

import pytest

from rosterhouse.functions.quantiles import value_histogram, with_ranks, with_ranks_distributed
from rosterhouse.plans import jobs, mart
from rosterhouse.schemas import RAW_SCHEMA
from rosterhouse.sources.warehouse import Warehouse
from tests.test_star import CODES, row

# Made-up staff: two departments, one label of its own, one member of each work mode missing somewhere.
STAFF = [row("A1", salary="100.00"), row("A2", salary="200.00", level="Senior"), row("A3", salary="600.00", status="Resigned"),
         row("B1", dept="Finance", salary="300.00", rating="Excellent"), row("B1", dept="Finance", salary="300.00", rating="Excellent"),
         row(None, dept="Finance")]


def tables(spark, folder, staff):
    spark.createDataFrame(staff, RAW_SCHEMA).write.parquet(f"{folder}/employee_records.parquet")
    spark.createDataFrame(CODES, "list_name string, code string, position int, score smallint").write.parquet(
        f"{folder}/hr_reference_codes.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    base, root = tables(spark, tmp_path_factory.mktemp("hr"), STAFF), str(tmp_path_factory.mktemp("warehouse"))
    assert jobs.build_star(spark, base, root).count() == 4
    return base, root


def test_reports_read_the_published_mart(spark, published, monkeypatch):
    def built(*args, **kwargs):
        raise AssertionError("a report built the mart again")

    monkeypatch.setattr(mart, "build_star", built)
    base, root = published
    rows = lambda job: [tuple(r) for r in job(spark, base, root).collect()]
    assert rows(jobs.headcount_by_department) == [("Finance", 1, 25.0), ("Sales", 3, 75.0)]
    assert sorted(r[:2] for r in rows(jobs.headcount_salary_by_department)) == [("Finance", 1), ("Sales", 3)]
    assert rows(jobs.level_work_mode_matrix) == [("Mid", "Remote", 3), ("Senior", "Remote", 1)]
    assert [r[0] for r in rows(jobs.dim_department)] == [1, 2]
    assert {r.reason for r in jobs.mart_quarantine(spark, base, root).collect()} == {"null_id"}
    kpis = jobs.kpi_overview(spark, base, root).first()
    assert (kpis.headcount, float(kpis.total_payroll), kpis.avg_salary) == (4, 1200.0, 300.0)
    statuses = {r.status_name: r.headcount for r in jobs.status_distribution(spark, base, root).collect()}
    assert statuses == {"Active": 3, "Resigned": 1}


def test_a_later_build_replaces_the_mart_and_leaves_no_work_tables(spark, published, tmp_path):
    _, root = published
    newer = tables(spark, tmp_path / "newer", [row("Z1"), row("Z2")])
    jobs.build_star(spark, newer, root)
    assert jobs.headcount_by_department(spark, newer, root).first().headcount == 2
    assert not [f for _, _, files in os.walk(f"{root}/work") for f in files]


def test_ranks_by_slices_keep_the_null_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (None, 5), (None, 7), ("b", None)], "g string, v int")
    hist = value_histogram(df, "v", ["g"])
    ranks = lambda ranked: sorted(map(tuple, ranked.select("g", "_v", "_c", "_cum", "_n").collect()), key=str)
    assert ranks(with_ranks_distributed(hist, ["g"])) == ranks(with_ranks(hist, ["g"]))
    assert len(ranks(with_ranks(hist, ["g"]))) == 4


def test_replaced_runs_are_removed(spark, tmp_path):
    wh, other = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path))
    strange = other.stage("raw", "t", spark.range(9), "elsewhere")
    for run, n in (("r1", 1), ("r2", 2), ("r3", 3)):
        wh.publish(run, [wh.stage("raw", "t", spark.range(n), run)])
    kept = wh.stage("raw", "u", spark.range(4), "r2")
    wh.publish("r2", [kept])  # a table of an older run may still be in use
    at_work = wh.stage("raw", "t", spark.range(5), "r4")
    freed = wh.remove_replaced()
    assert freed["r1"] > 0 and freed["r2"] > 0 and freed["r3"] == freed["r4"] == 0
    left = wh.stored_bytes()
    assert left["r1"] == 0 and left["r2"] > 0 and left["r3"] > 0
    assert (wh.read("raw", "t").count(), wh.read("raw", "u").count(), wh.read_staged(at_work).count()) == (3, 4, 5)
    assert not any(wh.remove_replaced().values())
    assert wh.remove_replaced(waiting_s=0)["r4"] > 0
    assert other.read_staged(strange).count() == 9
