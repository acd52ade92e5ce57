"""All figures of the workforce dashboard in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterhouse.operators import reports
from rosterhouse.operators.star import Star

PAGES = {
    "HR Overview": ("kpi_overview", "headcount_by_department", "salary_by_department", "work_mode_distribution"),
    "Workforce Analysis": ("age_distribution", "workforce_by_location", "workforce_by_level"),
    "Compensation Analysis": ("salary_by_department", "salary_benchmark_by_level", "salary_by_tenure_band",
                              "performance_distribution"),
    "Hiring Trends": ("workforce_growth", "hiring_seasonality", "hires_by_department_year"),
}

# Columns that name a report's rows; other reports are keyed by their first column.
ROW_KEYS = {"kpi_overview": (), "workforce_by_location": ("country", "city"),
            "hires_by_department_year": ("year", "department_name")}


def report_figures(name: str, report: DataFrame) -> DataFrame:
    """(report, member, member_2, measure, value) of a report's numeric columns."""
    key = ROW_KEYS.get(name, report.columns[:1])
    measures = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name not in key]
    members = [F.col(c).cast("string") for c in key] + [F.lit("")] * (2 - len(key))
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                  for m in measures]))
    return report.select(F.lit(name).alias("report"), members[0].alias("member"), members[1].alias("member_2"),
                         figures.alias("f")).select("report", "member", "member_2", "f.*")


def dashboard_figures(star: Star, codes: DataFrame) -> DataFrame:
    """The figures of every page; a report on several pages is computed once."""
    pages: dict[str, list[str]] = {}
    for page, names in PAGES.items():
        for name in names:
            pages.setdefault(name, []).append(page)
    parts = []
    for name, shown_on in pages.items():
        make = getattr(reports, name)
        report = make(star, codes) if name == "workforce_by_level" else make(star)
        parts.append(report_figures(name, report).select(
            F.explode(F.array(*[F.lit(p) for p in shown_on])).alias("page"), "*"))
    return reduce(DataFrame.unionByName, parts)
