"""The fact laid out for filters gives the same rows as the plain fact, from fewer folders."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterhouse.plans.filters import FACT_BY_FILTERS, KEYS, group_count, publish_for_filters, read_filtered
from rosterhouse.plans.mart import MART, build_star
from rosterhouse.sources.tables import read_employee_records, read_reference_codes
from rosterhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def published(spark, request, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("filters")))
    folder = data_dir(request.param)
    star = build_star(spark, read_employee_records(spark, folder), read_reference_codes(spark, folder), wh,
                      collect_statistics=False).star
    return star, wh, publish_for_filters(star, wh).collect()


def test_report_adds_up(published):
    star, _, report = published
    total = star.fact.count()
    for key in KEYS:
        assert {r["filter_value"]: r["headcount"] for r in report if r["filter_column"] == key} == {
            r[key]: r["count"] for r in star.fact.groupBy(key).count().collect()}
        shares = [r["rows_read"] for r in report if r["filter_column"] == key]
        assert all(r["headcount"] <= r["rows_read"] <= total for r in report if r["filter_column"] == key)
        assert len(shares) < 2 or max(shares) < total, f"a filter on {key} skips nothing"


def test_filtered_reads(published):
    star, wh, report = published
    stored = wh.current(MART, FACT_BY_FILTERS).path
    for key in KEYS:
        row = next(r for r in report if r["filter_column"] == key)
        got = read_filtered(wh, key, row["filter_value"])
        wanted = star.fact.where(F.col(key) == row["filter_value"])
        assert got.columns == wanted.columns
        assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0
        # Every row of the folders that hold a match, counted from the files themselves.
        folders = {os.path.dirname(r[0]) for r in wh.read(MART, FACT_BY_FILTERS).where(
            F.col(key) == row["filter_value"]).select(F.col("_metadata.file_path")).distinct().collect()}
        in_files = sum(pq.ParquetFile(f).metadata.num_rows for d in folders
                       for f in glob.glob(f"{stored}/{os.path.basename(d)}/*.parquet"))
        assert in_files <= row["rows_read"]


def test_lookup_by_id_and_unknown_values(published):
    star, wh, _ = published
    wanted = star.fact.first()
    found = read_filtered(wh, "employee_id", wanted["employee_id"])
    assert found.collect() == [wanted]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "folder" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert read_filtered(wh, "status_key", -1).count() == 0
    assert read_filtered(wh, "employee_id", "nobody").count() == 0


def test_groups_grow_with_the_fact():
    assert [group_count(n) for n in (0, 10 ** 6, 10 ** 10, 10 ** 12)] == [2, 2, 3, 4]
