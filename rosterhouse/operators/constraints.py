"""Key, NULL, check, length and reference rules as validation jobs.

Parquet tables enforce no constraints, so each rule is a job that counts its
violations. The rules of one table are folded into a single aggregate, one
scan per table; ``enforce`` raises before anything is published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterhouse.functions.columns import count_where
from rosterhouse.operators.relational import sized_broadcast

VIOLATION_SCHEMA = "table_name string, rule string, violations bigint"


class GateError(RuntimeError):
    """A validation gate found violations; nothing was published."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{t}.{r}: {n}" for t, r, n in failures)
        super().__init__(f"validation gate failed: {lines}")


def row_rules(df: DataFrame, table: str, not_null: Sequence[str] = (),
              fits: Mapping[str, int] | None = None,
              checks: Mapping[str, Column] | None = None) -> DataFrame:
    """NULL, length and check rules of one table in one aggregate.

    A check whose predicate is NULL passes, as SQL CHECK constraints do.
    """
    aggs: list[Column] = []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c} not null"))
    for c, n in (fits or {}).items():
        aggs.append(count_where(F.length(F.col(c)) > n).alias(f"{c} length <= {n}"))
    for name, pred in (checks or {}).items():
        aggs.append(count_where(~pred).alias(name))
    if not aggs:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    wide = df.agg(*aggs)
    names = [a for a in wide.columns]
    return (wide.unpivot([], names, "rule", "violations")
                .select(F.lit(table).alias("table_name"), "rule",
                        F.col("violations").cast("long").alias("violations")))


def require_unique(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Surplus rows over unique keys: rows whose key is carried by another row."""
    dup = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")))
    return dup.select(F.lit(table).alias("table_name"),
                      F.lit(f"unique ({', '.join(cols)})").alias("rule"),
                      F.col("violations").cast("long"))


def require_foreign_key(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                        table: str) -> DataFrame:
    """Child rows with a non-NULL key missing from the parent (NULL keys pass)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = child.where(F.col(child_key).isNotNull()).join(
        sized_broadcast(keys), F.col(child_key) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"{child_key} references {parent_key}").alias("rule"),
        F.col("violations").cast("long"))


def collect_violations(parts: Sequence[DataFrame]) -> list[tuple[str, str, int]]:
    """Runs all rule jobs as one query; the result has one small row per rule."""
    if not parts:
        return []
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return [(r["table_name"], r["rule"], int(r["violations"] or 0)) for r in union.collect()]


def enforce(parts: Sequence[DataFrame]) -> list[tuple[str, str, int]]:
    """Raises :class:`GateError` if any rule has violations; returns all rule results."""
    results = collect_violations(parts)
    failures = [r for r in results if r[2] > 0]
    if failures:
        raise GateError(failures)
    return results
