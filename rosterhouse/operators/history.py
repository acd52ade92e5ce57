"""Employment history: periods of unchanged status, and who joined and left.

An employee starts as active on the hire date and keeps a status until a later
change replaces it. Employees whose status is resigned or terminated are gone;
all others, leave included, are employed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.config import ACTIVE_STATUS, GONE_STATUSES, SNAPSHOT_DATE, STATUS_LIST
from rosterhouse.functions.columns import pct
from rosterhouse.operators.relational import sized_broadcast
from rosterhouse.operators.reports import with_dimensions
from rosterhouse.operators.star import Star


def hire_dates(star: Star) -> DataFrame:
    """(employee_id, hired_on) of every employee in the fact."""
    return with_dimensions(star, ["dim_date"]).select("employee_id", F.col("full_date").alias("hired_on"))


def judge_changes(changes: DataFrame, hires: DataFrame, codes: DataFrame) -> DataFrame:
    """Every status change with ``reason``, why it does not count (NULL when it does).

    Changes without an employee id match nobody, so they stay out of the join.
    """
    listed = (codes.where(F.col("list_name") == STATUS_LIST)
                   .select(F.col("code").alias("status"), F.lit(True).alias("_listed")).dropDuplicates(["status"]))
    rows = changes.select("change_id", "employee_id", "effective_on", "status")
    known = rows.where(F.col("employee_id").isNotNull()).join(hires, "employee_id", "left")
    nobody = rows.where(F.col("employee_id").isNull()).withColumn("hired_on", F.lit(None).cast("date"))
    reason = (F.when(F.col("employee_id").isNull() | F.col("effective_on").isNull() | F.col("status").isNull(), "null_value")
               .when(F.col("hired_on").isNull(), "unknown_employee")
               .when(F.col("effective_on") <= F.col("hired_on"), "not_after_hire")
               .when(F.col("_listed").isNull(), "unknown_status"))
    return (known.unionByName(nobody).join(F.broadcast(listed), "status", "left")
                 .select("change_id", "employee_id", "effective_on", "status", reason.alias("reason")))


def status_periods(hires: DataFrame, counting: DataFrame) -> DataFrame:
    """One row per employee and period of unchanged status; the last one has no ``valid_to``.

    Of several changes of one employee on one day, the last entered applies.
    """
    daily = (counting.groupBy("employee_id", F.col("effective_on").alias("valid_from"))
                     .agg(F.max_by("status", "change_id").alias("status")))
    start = hires.select("employee_id", F.col("hired_on").alias("valid_from"), F.lit(ACTIVE_STATUS).alias("status"))
    in_order = Window.partitionBy("employee_id").orderBy("valid_from")
    begun = (start.unionByName(daily)
                  .withColumn("_before", F.lag("status").over(in_order))
                  .where(F.col("_before").isNull() | (F.col("_before") != F.col("status"))))
    return begun.select("employee_id", "status", "valid_from",
                        F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"))


def history_gate(periods: DataFrame, fact: DataFrame) -> DataFrame:
    """Employees that are in only one of the history and the fact."""
    both = (periods.select("employee_id").distinct().withColumn("_in_history", F.lit(True))
                   .join(fact.select("employee_id", F.lit(True).alias("_in_fact")), "employee_id", "full"))
    return both.agg(F.count_if(F.col("_in_history").isNull() | F.col("_in_fact").isNull()).alias("violations")).select(
        F.lit("status_history").alias("table_name"), F.lit("same employees as the fact").alias("rule"), "violations")


def moves(periods: DataFrame) -> DataFrame:
    """Periods that begin with a hire, an exit or a return, by year: columns year and move."""
    gone = F.col("status").isin(*GONE_STATUSES)
    before = F.lag(gone).over(Window.partitionBy("employee_id").orderBy("valid_from"))
    move = (F.when(F.col("_before").isNull(), "hire")
             .when(~F.col("_before") & gone, "exit")
             .when(F.col("_before") & ~gone, "return"))
    return (periods.withColumn("_before", before)
                   .withColumns({"year": F.year("valid_from").cast("smallint"), "move": move})
                   .where(F.col("move").isNotNull()))


def count_moves(move: str) -> Column:
    return F.count_if(F.col("move") == move)


def zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).cast("long").alias(name)


def net_workforce_growth(star: Star, periods: DataFrame) -> DataFrame:
    """Hires, returns and exits per calendar year, with the headcount at both ends of the year.

    Headcounts are running totals of the moves; nobody is employed before the first year.
    """
    counts = moves(periods).groupBy("year").agg(
        count_moves("hire").alias("hires"), count_moves("return").alias("returns"), count_moves("exit").alias("exits"))
    years = star["dim_date"].select("year").distinct()
    yearly = (years.join(counts, "year", "left").select("year", zero("hires"), zero("returns"), zero("exits"))
                   .withColumn("net_change", F.col("hires") + F.col("returns") - F.col("exits"))
                   .withColumn("closing_headcount", F.sum("net_change").over(Window.orderBy("year")))
                   .withColumn("opening_headcount", F.col("closing_headcount") - F.col("net_change")))
    return yearly.select("year", "opening_headcount", "hires", "returns", "exits", "net_change", "closing_headcount",
                         pct("net_change", "opening_headcount").alias("growth_pct")).orderBy("year")


def attrition_rates(star: Star, periods: DataFrame) -> DataFrame:
    """Resignations and terminations per year and department over the mean of both year-end headcounts.

    Employees count in the department the fact gives them, in all years.
    """
    counts = (moves(periods).join(star.fact.select("employee_id", "department_key"), "employee_id")
              .groupBy("year", "department_key")
              .agg(F.count_if((F.col("move") == "exit") & (F.col("status") == "Resigned")).alias("resigned"),
                   F.count_if((F.col("move") == "exit") & (F.col("status") == "Terminated")).alias("terminated"),
                   (count_moves("hire") + count_moves("return") - count_moves("exit")).alias("net")))
    # Every year with every department: two small dimensions.
    grid = star["dim_date"].select("year").distinct().crossJoin(sized_broadcast(
        star["dim_department"], rows=star.rows.get("dim_department")))
    yearly = grid.join(counts, ["year", "department_key"], "left").select(
        "year", "department_name", zero("resigned"), zero("terminated"), zero("net"))
    closing = F.sum("net").over(Window.partitionBy("department_name").orderBy("year"))
    exits = F.col("resigned") + F.col("terminated")
    return (yearly.withColumn("_closing", closing)
                  .withColumn("avg_headcount", (F.col("_closing") * 2 - F.col("net")) / F.lit(2.0))
                  .select("year", "department_name", "resigned", "terminated", "avg_headcount",
                          pct(exits, "avg_headcount").alias("attrition_pct"))
                  .orderBy("year", "department_name"))


def retention(periods: DataFrame, last_year: int = SNAPSHOT_DATE.year) -> DataFrame:
    """Per hire year and number of years after: how many were hired, and how many of them are employed then.

    The day that counts is the anniversary of each employee's own hire, 28 February for
    a hire on the 29th. Years after ``last_year`` are not known yet and have no rows.
    """
    hired_on = F.min("valid_from").over(Window.partitionBy("employee_id"))
    known = (periods.withColumn("_hired", hired_on).withColumn("hire_year", F.year("_hired").cast("smallint"))
                    .where(F.col("hire_year") < last_year))
    years = F.explode(F.sequence(F.lit(1), F.lit(last_year) - F.col("hire_year").cast("int"))).alias("years_after")
    day = F.add_months("_hired", F.col("years_after") * 12)
    there = (known.where(~F.col("status").isin(*GONE_STATUSES)).select("*", years)
                  .where((day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
                  .groupBy("hire_year", "years_after").agg(F.count(F.lit(1)).alias("employed")))
    hires = known.where(F.col("valid_from") == F.col("_hired")).groupBy("hire_year").agg(F.count(F.lit(1)).alias("hired"))
    return (hires.select("*", years).join(there, ["hire_year", "years_after"], "left")
                 .select("hire_year", "years_after", "hired", zero("employed"))
                 .withColumn("retention_pct", pct("employed", "hired")).orderBy("hire_year", "years_after"))
