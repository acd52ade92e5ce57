"""Pay compared with what colleagues in a like position earn."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterhouse.operators.relational import sized_broadcast
from rosterhouse.operators.reports import with_dimensions
from rosterhouse.operators.star import Star

CATEGORIES = ("department_key", "job_level_key", "location_key")


def label_sums(fact: DataFrame) -> list:
    """Rows and sums of experience and log pay for every label and every pair of labels.

    These are the entries of the normal equations. Rows are reduced to one per
    combination of labels before the sums for labels and pairs are taken.
    """
    x, y = F.col("experience_years").cast("double"), F.log(F.col("salary").cast("double"))
    cells = fact.groupBy(*CATEGORIES).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(y).alias("y"),
        F.sum(x * y).alias("xy"))
    groups = [(), *[(c,) for c in CATEGORIES], *combinations(CATEGORIES, 2)]
    kept = F.explode(F.array(*[F.struct(
        F.lit(i).alias("grouping"), *[(F.col(c) if c in g else F.lit(None).cast("int")).alias(c) for c in CATEGORIES])
        for i, g in enumerate(groups)]))
    sums = ("n", "x", "xx", "y", "xy")
    return (cells.select(kept.alias("g"), *sums).select("g.*", *sums).groupBy("grouping", *CATEGORIES)
                 .agg(*[F.sum(s).alias(s) for s in sums]).collect())


def fit_log_pay(sums: list) -> tuple[float, float, dict[tuple[str, int], float]]:
    """Least-squares constant, effect of a year of experience, and effect of each label on log pay."""
    labels = sorted({(c, r[c]) for r in sums for c in CATEGORIES if r[c] is not None})
    place = {label: i + 2 for i, label in enumerate(labels)}
    left, right = np.zeros((len(labels) + 2,) * 2), np.zeros(len(labels) + 2)
    for r in sums:
        at = [place[c, r[c]] for c in CATEGORIES if r[c] is not None]
        if not at:
            left[:2, :2] = [[r["n"], r["x"]], [r["x"], r["xx"]]]
            right[:2] = r["y"], r["xy"]
        elif len(at) == 1:
            i = at[0]
            left[i, i] = left[i, 0] = left[0, i] = r["n"]
            left[i, 1] = left[1, i] = r["x"]
            right[i] = r["y"]
        else:
            left[at[0], at[1]] = left[at[1], at[0]] = r["n"]
    # Labels of one kind add up to the constant, so many solutions fit equally; take the smallest.
    scale = 1 / np.sqrt(np.maximum(np.diag(left), 1))
    inverse = np.linalg.pinv(left * np.outer(scale, scale), rcond=1e-11, hermitian=True)
    solution = np.zeros(len(right))
    for _ in range(3):  # repeated on what is left, to remove rounding errors
        solution += scale * (inverse @ (scale * (right - left @ solution)))
    return float(solution[0]), float(solution[1]), {label: float(solution[i]) for label, i in place.items()}


def pay_review(star: Star) -> DataFrame:
    """Every employee's salary, the salary expected for the position, and their ratio.

    The expected salary comes from one regression of log salary on experience,
    department, job level and location over all employees. Only sums for labels and
    pairs of labels reach the driver; their number depends on the dimensions' sizes.
    """
    constant, per_year, effects = fit_log_pay(label_sums(star.fact))
    log_pay = F.lit(constant) + F.lit(per_year) * F.col("experience_years")
    rows = with_dimensions(star, ["dim_department", "dim_job_level"])
    for name in CATEGORIES:
        found = [(key, effect) for (c, key), effect in effects.items() if c == name]
        table = star.fact.sparkSession.createDataFrame(found, f"{name} int, _{name} double")
        rows = rows.join(sized_broadcast(table, rows=len(found)), name)
        log_pay = log_pay + F.col(f"_{name}")
    return rows.withColumn("expected_salary", F.exp(log_pay)).select(
        "employee_id", "department_name", "job_level_name", "salary", "expected_salary",
        (F.col("salary").cast("double") / F.col("expected_salary")).alias("pay_ratio"))
