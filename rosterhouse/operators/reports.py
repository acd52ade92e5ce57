"""Workforce reports over the published star.

Every report scans the fact once, joins only the dimensions it needs (each
broadcast when its measured size allows), aggregates, and finishes on the
small aggregated result. All statuses count unless the caller filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.config import (
    ACTIVE_STATUS, AGE_BAND_WIDTH, HIGH_PERFORMER_SCORE, JOB_LEVEL_LIST, TENURE_BAND_EDGES,
)
from rosterhouse.functions.columns import count_where, mean, pct
from rosterhouse.functions.quantiles import SINGLE_TASK_VALUES, exact_quantiles
from rosterhouse.operators.relational import share_of_total, sized_broadcast
from rosterhouse.operators.star import Star

# Dimension table, its key in the fact, and its key in the dimension.
DIM_KEYS = {
    "dim_department": ("department_key", "department_key"),
    "dim_job_level": ("job_level_key", "job_level_key"),
    "dim_location": ("location_key", "location_key"),
    "dim_performance_rating": ("performance_rating_key", "performance_rating_key"),
    "dim_status": ("status_key", "status_key"),
    "dim_work_mode": ("work_mode_key", "work_mode_key"),
    "dim_date": ("hire_date_key", "date_key"),
}

# Which dimension provides each attribute a report may group or filter by.
ATTRIBUTES = {
    "department_name": "dim_department",
    "job_level_name": "dim_job_level",
    "country": "dim_location",
    "city": "dim_location",
    "performance_rating": "dim_performance_rating",
    "rating_score": "dim_performance_rating",
    "status_name": "dim_status",
    "work_mode_name": "dim_work_mode",
    "full_date": "dim_date",
    "year": "dim_date",
    "quarter": "dim_date",
    "month": "dim_date",
    "month_name": "dim_date",
}


def with_dimensions(star: Star, dims: Sequence[str], fact: DataFrame | None = None) -> DataFrame:
    """The fact joined (inner, on keys) to the named dimensions only."""
    df = star.fact if fact is None else fact
    for name in dims:
        fk, pk = DIM_KEYS[name]
        dim = star[name]
        if fk != pk:
            dim = dim.withColumnRenamed(pk, fk)
        df = df.join(sized_broadcast(dim, rows=star.rows.get(name)), fk, "inner")
    return df


def star_query(star: Star, measures: Mapping[str, Column], by: Sequence[str] = (),
               filters: Mapping[str, object] | None = None) -> DataFrame:
    """Any measures of the fact by any dimension attributes, filtered by dimension values.

    ``filters`` maps an attribute to a value, a list of values, or a Column
    predicate; each filter restricts its dimension, and the dimension's inner
    join restricts the fact.
    """
    filters = dict(filters or {})
    needed: list[str] = []
    for attr in list(by) + list(filters):
        dim = ATTRIBUTES[attr]
        if dim not in needed:
            needed.append(dim)
    df = star.fact
    for name in needed:
        fk, pk = DIM_KEYS[name]
        dim = star[name]
        for attr, cond in filters.items():
            if ATTRIBUTES[attr] != name:
                continue
            if isinstance(cond, Column):
                dim = dim.where(cond)
            elif isinstance(cond, (list, tuple, set)):
                dim = dim.where(F.col(attr).isin(list(cond)))
            else:
                dim = dim.where(F.col(attr) == F.lit(cond))
        if fk != pk:
            dim = dim.withColumnRenamed(pk, fk)
        df = df.join(sized_broadcast(dim, rows=star.rows.get(name)), fk, "inner")
    out = df.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])
    return out.orderBy(*by) if by else out


def headcount_salary_by_department(star: Star) -> DataFrame:
    return star_query(star, {"headcount": F.count(F.lit(1)),
                             "avg_salary": mean("salary")}, ["department_name"])


def kpi_overview(star: Star) -> DataFrame:
    df = with_dimensions(star, ["dim_performance_rating", "dim_status"])
    return df.agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").cast("decimal(20,2)").alias("total_payroll"),
        mean("salary").alias("avg_salary"),
        mean("tenure_years").alias("avg_tenure"),
        F.avg("age").cast("double").alias("avg_age"),
        F.avg("experience_years").cast("double").alias("avg_experience"),
        F.avg("rating_score").cast("double").alias("avg_rating_score"),
        pct(count_where(F.col("status_name") == ACTIVE_STATUS), F.count(F.lit(1))).alias("active_pct"),
    )


def headcount_share(star: Star, attrs: Sequence[str]) -> DataFrame:
    counts = star_query(star, {"headcount": F.count(F.lit(1))}, attrs)
    return share_of_total(counts, "headcount", "share_pct").orderBy(*attrs)


def headcount_by_department(star: Star) -> DataFrame:
    return headcount_share(star, ["department_name"])


def workforce_by_location(star: Star) -> DataFrame:
    return star_query(star, {"headcount": F.count(F.lit(1))}, ["country", "city"])


def status_distribution(star: Star) -> DataFrame:
    return headcount_share(star, ["status_name"])


def work_mode_distribution(star: Star) -> DataFrame:
    return headcount_share(star, ["work_mode_name"])


def workforce_by_level(star: Star, codes: DataFrame) -> DataFrame:
    """Headcount per level in the business order of the code list; unlisted levels last."""
    counts = star_query(star, {"headcount": F.count(F.lit(1))}, ["job_level_name"])
    positions = (codes.where(F.col("list_name") == JOB_LEVEL_LIST)
                      .select(F.col("code").alias("job_level_name"), "position")
                      .dropDuplicates(["job_level_name"]))
    return (counts.join(F.broadcast(positions), "job_level_name", "left")
                  .select("job_level_name", "position", "headcount")
                  .orderBy(F.col("position").asc_nulls_last(), "job_level_name"))


def age_distribution(star: Star, width: int = AGE_BAND_WIDTH) -> DataFrame:
    start = (F.floor(F.col("age") / width) * width).cast("int")
    counts = star.fact.groupBy(start.alias("age_band_start")).agg(F.count(F.lit(1)).alias("headcount"))
    return counts.select(
        "age_band_start",
        F.concat(F.col("age_band_start").cast("string"), F.lit("-"),
                 (F.col("age_band_start") + width - 1).cast("string")).alias("age_band"),
        "headcount").orderBy("age_band_start")


def salary_by_department(star: Star) -> DataFrame:
    out = star_query(star, {"headcount": F.count(F.lit(1)),
                            "avg_salary": mean("salary")}, ["department_name"])
    return (out.withColumn("salary_rank",
                           F.rank().over(Window.orderBy(F.col("avg_salary").desc())).cast("int"))
               .orderBy("salary_rank", "department_name"))


def salary_benchmark_by_level(star: Star) -> DataFrame:
    df = with_dimensions(star, ["dim_job_level"])
    means = df.groupBy("job_level_name").agg(F.count(F.lit(1)).alias("headcount"),
                                             mean("salary").alias("avg_salary"))
    quarts = exact_quantiles(df, "salary", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                             ["job_level_name"], single_task_values=SINGLE_TASK_VALUES).drop("n")
    return (means.join(quarts, "job_level_name", "left")
                 .select("job_level_name", "headcount", "avg_salary", "q1", "median", "q3")
                 .orderBy("job_level_name"))


Band = tuple[str, int, float | None, float | None]


def tenure_bands(edges: Sequence[float] = TENURE_BAND_EDGES) -> list[Band]:
    """(label, order, lower, upper) of left-closed bands; the first and last are open."""
    bands = [(f"<{edges[0]}", 1, None, float(edges[0]))]
    for i in range(len(edges) - 1):
        bands.append((f"{edges[i]}-{edges[i + 1]}", i + 2, float(edges[i]), float(edges[i + 1])))
    bands.append((f"{edges[-1]}+", len(edges) + 1, float(edges[-1]), None))
    return bands


def salary_by_tenure_band(star: Star, edges: Sequence[float] = TENURE_BAND_EDGES) -> DataFrame:
    bands = tenure_bands(edges)
    t = F.col("tenure_years")
    order: Column = F.lit(None)
    for _label, o, lo, hi in reversed(bands):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(lo))
        if hi is not None:
            cond = cond & (t < F.lit(hi))
        order = F.when(cond, F.lit(o)).otherwise(order)
    stats = (star.fact.groupBy(order.alias("band_order"))
                      .agg(F.count(F.lit(1)).alias("headcount"),
                           mean("salary").alias("avg_salary")))
    spark = star.fact.sparkSession
    band_df = spark.createDataFrame([(label, o) for label, o, _, _ in bands],
                                    "tenure_band string, band_order int")
    return (F.broadcast(band_df).join(stats, "band_order", "left")
              .select("tenure_band", "band_order",
                      F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"), "avg_salary")
              .orderBy("band_order"))


def payroll_cost_by_department(star: Star) -> DataFrame:
    out = star_query(star, {"total_salary": F.sum("salary").cast("decimal(20,2)")},
                     ["department_name"])
    return share_of_total(out, "total_salary", "share_pct").orderBy("department_name")


def performance_distribution(star: Star) -> DataFrame:
    out = star_query(star, {"headcount": F.count(F.lit(1))}, ["performance_rating", "rating_score"])
    return (share_of_total(out, "headcount", "share_pct")
            .select("performance_rating", "rating_score", "headcount", "share_pct")
            .orderBy(F.col("rating_score").desc(), "performance_rating"))


def rating_by_department(star: Star) -> DataFrame:
    df = with_dimensions(star, ["dim_department", "dim_performance_rating"])
    return (df.groupBy("department_name")
              .agg(F.count(F.lit(1)).alias("headcount"),
                   F.avg("rating_score").cast("double").alias("avg_rating_score"))
              .orderBy("department_name"))


def high_performers(star: Star, min_score: int = HIGH_PERFORMER_SCORE) -> DataFrame:
    """Employees whose rating scores at least ``min_score``; the rating filter runs on the dimension."""
    ratings = star["dim_performance_rating"].where(F.col("rating_score") >= min_score)
    top = star.fact.join(sized_broadcast(ratings, rows=star.rows.get("dim_performance_rating")),
                         "performance_rating_key", "inner")
    df = with_dimensions(star, ["dim_department", "dim_job_level"], fact=top)
    return df.select("employee_id", "department_name", "job_level_name", "performance_rating",
                     "salary")


def _hires_by(star: Star, by: Sequence[str], dims: Sequence[str]) -> DataFrame:
    df = with_dimensions(star, ["dim_date", *dims])
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("hires"))


def hires_over_time(star: Star) -> DataFrame:
    """Hires per calendar month of the calendar dimension, 0 for months without hires."""
    return hires_by_period(star, "month")


def hires_by_period(star: Star, grain: str = "month") -> DataFrame:
    """Hires per calendar year, quarter or month of the calendar, 0 for periods without hires."""
    keys = {"year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "month"]}[grain]
    periods = star["dim_date"].select(*keys).distinct()
    counts = _hires_by(star, keys, [])
    return (periods.join(counts, keys, "left")
                   .select(*keys, F.coalesce("hires", F.lit(0)).cast("long").alias("hires"))
                   .orderBy(*keys))


def hiring_seasonality(star: Star) -> DataFrame:
    counts = _hires_by(star, ["quarter"], [])
    spark = star.fact.sparkSession
    quarters = spark.createDataFrame([(q,) for q in (1, 2, 3, 4)], "quarter smallint")
    joined = (F.broadcast(quarters).join(counts, "quarter", "left")
              .withColumn("hires", F.coalesce("hires", F.lit(0)).cast("long")))
    return share_of_total(joined, "hires", "share_pct").orderBy("quarter")


def hires_by_department_year(star: Star) -> DataFrame:
    counts = _hires_by(star, ["year", "department_name"], ["dim_department"])
    return share_of_total(counts, "hires", "share_pct", ["year"]).orderBy("year", "department_name")


def hires_by_location_year(star: Star) -> DataFrame:
    return _hires_by(star, ["year", "country", "city"], ["dim_location"]).orderBy(
        "year", "country", "city")


def workforce_growth(star: Star) -> DataFrame:
    """Hires per calendar year, running total and change on the year before."""
    years = star["dim_date"].select("year").distinct()
    counts = _hires_by(star, ["year"], [])
    w = Window.orderBy("year")
    joined = (years.join(counts, "year", "left")
                   .withColumn("hires", F.coalesce("hires", F.lit(0)).cast("long")))
    prev = F.lag("hires").over(w)
    return (joined.withColumn("cumulative_hires",
                              F.sum("hires").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
                  .withColumn("yoy_change", (F.col("hires") - prev).cast("long"))
                  .withColumn("yoy_pct", pct(F.col("hires") - prev, prev))
                  .orderBy("year"))


def department_scorecard(star: Star, clean: DataFrame) -> DataFrame:
    """Headcount, pay, rating, tenure and share active per department, with the share
    of its clean rows that needed a correction."""
    df = with_dimensions(star, ["dim_department", "dim_performance_rating", "dim_status"])
    published = df.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("headcount"),
        mean("salary").alias("avg_salary"),
        mean("tenure_years").alias("avg_tenure"),
        F.avg("rating_score").cast("double").alias("avg_rating_score"),
        pct(count_where(F.col("status_name") == ACTIVE_STATUS), F.count(F.lit(1))).alias("active_pct"))
    corrected = (clean.where(F.col("department").isNotNull())
                      .groupBy(F.col("department").alias("department_name"))
                      .agg(pct(count_where(F.col("was_corrected")), F.count(F.lit(1)))
                           .alias("corrected_pct")))
    return published.join(corrected, "department_name", "left").orderBy("department_name")


def level_work_mode_matrix(star: Star) -> DataFrame:
    """Headcount for every (job level, work mode) pair of members, 0 when empty.

    Rows are counted by both keys first; only the counts meet the grid of members.
    """
    keys = ["job_level_key", "work_mode_key"]
    counts = star.fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("headcount"))
    grid = star["dim_job_level"].crossJoin(star["dim_work_mode"])
    return (grid.join(counts, keys, "left")
                .select("job_level_name", "work_mode_name", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"))
                .orderBy("job_level_name", "work_mode_name"))


def mart_table_counts(star: Star) -> DataFrame:
    """(section, table_name, row_count) of the eight mart tables, by table name."""
    parts = None
    for name in sorted(star.tables):
        p = star[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("Dimensions").alias("section"), F.lit(name).alias("table_name"), "row_count")
        parts = p if parts is None else parts.unionByName(p)
    return parts.orderBy("table_name")
