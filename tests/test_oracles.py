"""Each job against the DuckDB SQL stating its expected result, over the sf0.01 and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from rosterhouse.oracles import ORACLE_SQL
from rosterhouse.operators import quality, reports
from rosterhouse.operators.cleaning import clean_employees
from rosterhouse.plans import jobs
from rosterhouse.plans.mart import build_star
from rosterhouse.sources.tables import read_employee_records, read_reference_codes
from rosterhouse.sources.warehouse import Warehouse
from tests.compare import same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
TABLES = ["employee_records", "hr_reference_codes", "hr_extract_files"]

# Jobs whose result is read from the mart; they share one build per session.
STAR_JOBS = {
    "build_star": lambda s, c, codes: s.fact,
    "mart_quarantine": lambda s, c, codes: s.quarantine,
    "mart_table_counts": lambda s, c, codes: reports.mart_table_counts(s),
    "mart_checks": lambda s, c, codes: quality.mart_checks(s.tables, c, s.rows),
    "workforce_by_level": lambda s, c, codes: reports.workforce_by_level(s, codes),
    "department_scorecard": lambda s, c, codes: reports.department_scorecard(s, c),
    "high_performers": lambda s, c, codes: reports.high_performers(s),
}


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
        cons[scale] = con
    return cons


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    out = {}
    for scale in SCALES:
        raw = read_employee_records(spark, data_dir(scale))
        codes = read_reference_codes(spark, data_dir(scale))
        wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        star = build_star(spark, raw, codes, wh).star
        out[scale] = (star, clean_employees(raw), codes)
    return out


def spark_result(name, spark, built, scale):
    star, clean, codes = built
    if name in STAR_JOBS:
        return STAR_JOBS[name](star, clean, codes)
    if name.startswith("dim_"):
        return star[name]
    fn = getattr(reports, name, None)
    if fn is not None and name not in ("mart_table_counts",):
        return fn(star)
    return getattr(jobs, name)(spark, data_dir(scale))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_expected_sql(name, scale, spark, duck, built):
    expected = duck[scale].execute(ORACLE_SQL[name]).fetchall()
    df = spark_result(name, spark, built[scale], scale)
    actual = [tuple(r) for r in df.collect()]
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"
