"""CSV export round trip, clustered layout, the exact-size sample and exact quantiles."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterhouse.functions.quantiles import exact_quantiles
from rosterhouse.operators.cleaning import clean_employees
from rosterhouse.operators.profiling import violation_sample
from rosterhouse.operators.relational import sample_exact, surrogate_keys
from rosterhouse.sources import sinks
from rosterhouse.sources.tables import read_employee_records
from tests.compare import same_rows
from tests.conftest import data_dir

AT = dt.datetime(2027, 1, 5, 8, 30, 1, 654321, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def odd_clean(spark):
    raw = read_employee_records(spark, data_dir("odd"))
    # Made-up awkward text for the round trip: quotes, commas, breaks, spaces and empty strings.
    extra = spark.createDataFrame(
        [("X1", ' "q", a\r\nb ', "", "t", "2020-01-01", "Good", 1, "Active", "Remote", None, 2020,
          "Λand", "  ", 40, "Mid")], raw.schema)
    return clean_employees(raw.unionByName(extra), AT).cache()


def test_csv_round_trip_is_exact(spark, odd_clean, scratch):
    path = os.path.join(scratch, "csv")
    sinks.export_csv(odd_clean, path)
    for f in glob.glob(os.path.join(path, "*.csv")):
        with open(f, encoding="utf-8", newline="") as fh:
            assert fh.readline().rstrip("\r\n").split(",")[0] == "employee_id"
    back = sinks.read_clean_csv(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in odd_clean.schema]
    assert back.exceptAll(odd_clean).count() == 0 and odd_clean.exceptAll(back).count() == 0


def test_csv_files_are_limited(spark, odd_clean, scratch):
    path = os.path.join(scratch, "limited")
    rows = odd_clean.coalesce(1)
    sinks.export_csv(rows, path, max_records_per_file=100)
    assert len(glob.glob(os.path.join(path, "*.csv"))) == -(-rows.count() // 100) > 1
    assert sinks.read_clean_csv(spark, path).count() == rows.count()


def test_clustered_layout(spark, odd_clean, scratch):
    path = os.path.join(scratch, "by_year")
    sinks.write_clustered(odd_clean, path, "hire_year", ["department", "job_level", "salary"])
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(path, "hire_year=*"))}
    years = {r[0] for r in odd_clean.select("hire_year").distinct().collect()}
    assert len(folders) == len(years)
    for f in glob.glob(os.path.join(path, "hire_year=*", "*.parquet")):
        t = pq.ParquetFile(f).read(columns=["department", "job_level", "salary"]).to_pylist()
        keys = [(r["department"] is not None, r["department"] or "", r["job_level"] is not None,
                 r["job_level"] or "", r["salary"] is not None, r["salary"] or 0.0) for r in t]
        assert keys == sorted(keys), f
    back = sinks.read_clustered(spark, path, odd_clean.columns, "hire_year")
    assert back.exceptAll(odd_clean).count() == 0 and odd_clean.exceptAll(back).count() == 0
    one = spark.read.parquet(path).where("hire_year = 2020").count()
    assert one == odd_clean.where("hire_year = 2020").count()


def test_sample_size_membership_and_stability(spark):
    raw = read_employee_records(spark, data_dir("odd"))
    a = violation_sample(raw, n=500, seed=42)
    b = violation_sample(raw.repartition(3), n=500, seed=42)
    rows_a, rows_b = a.collect(), b.collect()
    assert len(rows_a) == 500
    assert sorted(map(repr, rows_a)) == sorted(map(repr, rows_b))
    projected = raw.select("employee_id", "experience_years", "age")
    assert a.select("employee_id", "experience_years", "age").exceptAll(projected).count() == 0
    everything = violation_sample(raw, n=10 ** 9, seed=1)
    assert everything.count() == raw.count()
    cols = ["employee_id", "experience_years", "age"]
    n = raw.count() - 5
    by_buffer = sample_exact(raw, n, 3, cols)
    by_ranking = sample_exact(raw, n, 3, cols, top_n_limit=10)
    assert by_buffer.count() == n
    assert by_buffer.exceptAll(by_ranking).count() == 0 and by_ranking.exceptAll(by_buffer).count() == 0


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [(str(g), float(v)) for g in range(4) for v in rng.integers(0, 50, size=int(rng.integers(1, 60)))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g])
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert abs(got[g][name] - float(np.quantile(vals, p))) < 1e-9
        assert got[g]["n"] == len(vals)
    empty = exact_quantiles(df.where("v < 0"), "v", {"med": 0.5}).collect()
    assert len(empty) == 1 and empty[0]["med"] is None


def test_distributed_keys_equal_window_keys(spark):
    members = spark.createDataFrame([(f"k{i:03d}", None if i % 7 else "x") for i in range(200)],
                                    "k1 string, k2 string")
    small = surrogate_keys(members, ["k1", "k2"], "key")
    large = surrogate_keys(members.repartition(5), ["k1", "k2"], "key", single_task_limit=0)
    ok, why = same_rows([tuple(r) for r in large.select("k1", "k2", "key").collect()],
                        [tuple(r) for r in small.select("k1", "k2", "key").collect()])
    assert ok, why


def test_sliced_ranking_equals_single_window(spark):
    from rosterhouse.functions.quantiles import (
        interpolate, quantile_aggs, ranked_histogram, value_histogram, with_ranks,
    )
    rng = np.random.default_rng(11)
    # One hot group holding most rows, as a skewed department would.
    rows = [("hot" if i % 10 else f"g{i % 3}", float(rng.integers(0, 5000))) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    hist = value_histogram(df, "v", ["g"])
    one = interpolate(with_ranks(hist, ["g"]).groupBy("g").agg(*quantile_aggs(probs)), probs)
    sliced = interpolate(ranked_histogram(hist, ["g"], single_task_values=0).groupBy("g")
                         .agg(*quantile_aggs(probs)), probs)
    ok, why = same_rows([tuple(r) for r in sliced.collect()], [tuple(r) for r in one.collect()])
    assert ok, why
    merged = hist.groupBy("_v").agg(F.sum("_c").alias("_c"))
    g_one = interpolate(with_ranks(merged).groupBy().agg(*quantile_aggs(probs)), probs).first()
    g_sliced = interpolate(ranked_histogram(merged, single_task_values=0).groupBy()
                           .agg(*quantile_aggs(probs)), probs).first()
    assert tuple(g_one) == tuple(g_sliced)
