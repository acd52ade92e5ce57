"""Generic relational operators on small hand-built rows, NULL keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterhouse.operators.relational import (
    find_orphans, first_per_group, lookup_left, order_by_categories, pivot_count, share_of_total,
)


def test_lookup_left_never_matches_null_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", "x"), (None, "y")], "k string, label string")
    got = {r["v"]: r["label"] for r in lookup_left(df, lookup, "k").collect()}
    assert got == {1: "x", 2: None, 3: None}


def test_find_orphans_counts_null_keys_unless_excluded(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "pk int")
    assert find_orphans(child, parent, "k", "pk").count() == 2
    assert find_orphans(child, parent, "k", "pk", keep_null_keys=False).count() == 1


def test_first_per_group_breaks_ties_by_label(spark):
    df = spark.createDataFrame([("d", "b", 5), ("d", "a", 5), ("d", "c", 1), ("e", "z", 2)],
                               "dept string, label string, n int")
    got = {r["dept"]: r["label"] for r in
           first_per_group(df, ["dept"], [F.col("n").desc(), F.col("label").asc()]).collect()}
    assert got == {"d": "a", "e": "z"}


def test_share_of_total_within_groups(spark):
    df = spark.createDataFrame([("y1", 1), ("y1", 3), ("y2", 5)], "g string, n int")
    got = sorted((r["g"], r["pct"]) for r in share_of_total(df, "n", "pct", ["g"]).collect())
    assert got == [("y1", 25.0), ("y1", 75.0), ("y2", 100.0)]


def test_pivot_count_fills_empty_cells(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "r string, c string")
    got = sorted(tuple(r) for r in pivot_count(df, "r", "c", ["x", "y", "z"]).collect())
    assert got == [("a", "x", 2), ("a", "y", 0), ("a", "z", 0), ("b", "x", 0), ("b", "y", 1),
                   ("b", "z", 0)]


def test_order_by_categories_keeps_listed_drops_unlisted(spark):
    counts = spark.createDataFrame([("Mid", 4), ("Intern", 1)], "level string, n int")
    order = spark.createDataFrame([("Director", 1), ("Mid", 2)], "code string, position int")
    got = [tuple(r) for r in order_by_categories(counts, "level", order).orderBy("position").collect()]
    assert got == [("Director", 1, None), ("Mid", 2, 4)]
