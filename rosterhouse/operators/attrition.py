"""How likely each employee is to leave, learned from who left in the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterhouse.config import DAYS_PER_YEAR, GONE_STATUSES
from rosterhouse.operators.relational import sized_broadcast, surrogate_keys
from rosterhouse.operators.reports import with_dimensions
from rosterhouse.operators.star import Star

CATEGORIES = ["department_key", "job_level_key", "country_key", "work_mode_key", "performance_rating_key"]


def staff_of_year(star: Star, periods: DataFrame, year: int) -> DataFrame:
    """Everyone employed at the start or the end of a year, with what the risk depends on.

    ``at_start`` and ``at_end`` say on which of the two days they were employed, ``left``
    whether they left in between, even if they came back.
    """
    gone = F.col("status").isin(*GONE_STATUSES)

    def employed_on(day: dt.date) -> Column:
        lasts = F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))
        return F.bool_or(~gone & (F.col("valid_from") <= F.lit(day)) & lasts)

    people = periods.groupBy("employee_id").agg(
        employed_on(dt.date(year - 1, 12, 31)).alias("at_start"), employed_on(dt.date(year, 12, 31)).alias("at_end"),
        F.bool_or(gone & (F.year("valid_from") == year)).alias("left")).where("at_start or at_end")
    countries = surrogate_keys(star["dim_location"].select("country").distinct(), ["country"], "country_key")
    places = star["dim_location"].join(countries, "country").select("location_key", "country_key")
    rows = with_dimensions(star, ["dim_date", "dim_department", "dim_job_level"])
    return (rows.join(sized_broadcast(places, rows=star.rows.get("dim_location")), "location_key").join(people, "employee_id")
                .select("employee_id", "department_name", "job_level_name", F.col("full_date").alias("hired_on"),
                        F.log(F.col("salary").cast("double")).alias("log_salary"), *CATEGORIES, "at_start", "at_end", "left"))


def tenure_on(day: dt.date) -> Column:
    return F.datediff(F.lit(day), "hired_on") / F.lit(float(DAYS_PER_YEAR))


def exit_risks(staff: DataFrame, year: int) -> DataFrame:
    """The risk of leaving within a year for everyone employed at the end of ``year``.

    A logistic regression on tenure, log salary and the categories, with half the sum of
    the squared coefficients as penalty. ``staff`` is read several times, so it should be stored.
    """
    learned = staff.where("at_start")
    people, left = learned.agg(F.count(F.lit(1)), F.count_if("left")).first()
    current = staff.where("at_end")
    result = ["employee_id", "department_name", "job_level_name"]
    if left in (0, people):
        return current.select(*result, F.lit(float(left > 0)).alias("exit_risk"))

    flags = [f"_{c}" for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=CATEGORIES, outputCols=flags, dropLast=False).fit(staff)
    assembler = VectorAssembler(inputCols=["tenure", "log_salary", *flags], outputCol="features")
    rows = learned.select("*", tenure_on(dt.date(year - 1, 12, 31)).alias("tenure"), F.col("left").cast("double").alias("label"))
    # The library averages the likelihood over the rows but not the penalty.
    model = LogisticRegression(regParam=1 / people, standardization=False, tol=1e-14, maxIter=1000).fit(
        assembler.transform(encoder.transform(rows)))

    per_year, per_log_salary, *effects = model.coefficients.toArray().tolist()
    log_odds = F.lit(model.intercept) + per_year * tenure_on(dt.date(year, 12, 31)) + per_log_salary * F.col("log_salary")
    for name, size in zip(CATEGORIES, encoder.categorySizes):
        own, effects = effects[:size], effects[size:]
        table = staff.sparkSession.createDataFrame(list(enumerate(own)), f"{name} int, _{name} double")
        current = current.join(sized_broadcast(table, rows=size), name)
        log_odds = log_odds + F.col(f"_{name}")
    return current.select(*result, (1 / (1 + F.exp(-log_odds))).alias("exit_risk"))
