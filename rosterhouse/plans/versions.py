"""Every version of an employee's record across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.operators.relational import sized_broadcast
from rosterhouse.plans.ingest import RAW
from rosterhouse.schemas import RAW_COLUMNS
from rosterhouse.sources.extracts import parse_extract_files, typed_records
from rosterhouse.sources.warehouse import Warehouse

VERSIONS = "employee_versions"
VALUES = [c for c in RAW_COLUMNS if c != "employee_id"]
VERSION_COLUMNS = [*RAW_COLUMNS, "version_no", "from_file", "to_file"]


def number_versions(states: DataFrame) -> DataFrame:
    """Versions from (employee_id, file_name, state), the employee's values after each file that has the employee.

    Files follow each other by name. ``seen_in`` lists all files that delivered a version:
    a file that arrives late may fall between two of them and split it.
    """
    files = Window.partitionBy("employee_id").orderBy("file_name")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(files))
    numbered = states.withColumn("_changed", changed.cast("int")).withColumn("version_no", F.sum("_changed").over(files).cast("int"))
    versions = numbered.groupBy("employee_id", "version_no").agg(
        F.min_by("state", "file_name").alias("state"), F.min("file_name").alias("from_file"),
        F.sort_array(F.collect_list("file_name")).alias("seen_in"))
    following = F.lead("from_file").over(Window.partitionBy("employee_id").orderBy("version_no"))
    return versions.withColumn("to_file", following).select("employee_id", "state.*", "version_no", "from_file", "to_file", "seen_in")


def extend_versions(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fits extract files into the published table of versions, in whatever order they arrive.

    Of several records of an employee in one file, the last counts. Rejected files and
    records without an employee id add nothing. A file that comes again replaces what it
    brought before. The new table is published when it is complete.
    """
    run_id = warehouse.new_run_id()
    parsed = warehouse.stage("work", "delivered_records", typed_records(parse_extract_files(files), numbered=True),
                             run_id, count=False)
    delivered = warehouse.read_staged(parsed)
    states = (delivered.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "file_name")
                       .agg(F.max_by(F.struct(*VALUES), "record_no").alias("state")))
    if warehouse.current(RAW, VERSIONS):
        known = warehouse.read(RAW, VERSIONS).select("employee_id", F.explode("seen_in").alias("file_name"),
                                                     F.struct(*VALUES).alias("state"))
        again = sized_broadcast(delivered.select("file_name").distinct())
        states = states.unionByName(known.join(again, "file_name", "left_anti"))
    staged = warehouse.stage(RAW, VERSIONS, number_versions(states), run_id)
    warehouse.discard(parsed)
    warehouse.publish(run_id, [staged])
    return warehouse.read_staged(staged).select(*VERSION_COLUMNS)
