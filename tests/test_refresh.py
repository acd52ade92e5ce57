"""The full refresh publishes all layers together; a failed run changes nothing readers see."""

from __future__ import annotations

import pytest

from rosterhouse.operators.constraints import GateError
from rosterhouse.plans import ingest
from rosterhouse.sources.tables import read_extract_files, read_reference_codes
from rosterhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def current_paths(wh: Warehouse) -> dict:
    return {(r["layer"], r["table_name"]): wh.current(r["layer"], r["table_name"]).path
            for r in wh.published_counts().collect()}


def test_refresh_then_failed_refresh(spark, tmp_path, monkeypatch):
    files = read_extract_files(spark, data_dir("sf0.001"))
    codes = read_reference_codes(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    counts = {(r["layer"], r["table_name"]): r["row_count"]
              for r in ingest.refresh_warehouse(spark, files, codes, wh).collect()}
    assert len(counts) == 11
    assert counts[("raw", "hr_employees_raw")] == counts[("clean", "hr_employees")]
    fact, quarantine = counts[("mart", "fact_employee")], counts[("mart", "mart_quarantine")]
    raw = wh.read("raw", "hr_employees_raw").drop("file_name")
    assert raw.distinct().count() == fact + quarantine

    before = current_paths(wh)
    import rosterhouse.plans.mart as mart

    def failing(star):
        return [spark.createDataFrame([("fact_employee", "forced", 1)],
                                      "table_name string, rule string, violations bigint")]
    monkeypatch.setattr(mart, "mart_gates", failing)
    with pytest.raises(GateError):
        ingest.refresh_warehouse(spark, files, codes, wh)
    assert current_paths(wh) == before
