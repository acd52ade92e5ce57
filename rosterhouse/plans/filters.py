"""The employee fact laid out so that a filter on any one of its key columns reads only part of it.

The values of every dimension key are split into a few groups of about equal headcount,
and employee ids into as many by hash. Rows that agree in all groups share a folder, so
the folder's number tells every group, and a filter on one value skips all folders of the
other groups of its column. Ids have a Bloom filter in each file besides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterhouse.functions.quantiles import ranked_histogram, value_histogram
from rosterhouse.operators.relational import sized_broadcast
from rosterhouse.operators.reports import DIM_KEYS
from rosterhouse.operators.star import Star
from rosterhouse.plans.mart import MART
from rosterhouse.schemas import FACT_COLUMNS
from rosterhouse.sources.warehouse import Warehouse

FACT_BY_FILTERS, FILTER_GROUPS = "fact_by_filters", "fact_filter_groups"
ID = "employee_id"
KEYS = [fact_key for fact_key, _ in DIM_KEYS.values()]
PLACES = {column: place for place, column in enumerate([*KEYS, ID])}

ROWS_PER_FILE = 1_000_000
# Two groups for each of the eight columns make 256 folders, four make 65,536.
FEWEST_GROUPS, MOST_GROUPS = 2, 4


def group_count(rows: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """As many groups a column as leave the folders with a full file on average, within the limits."""
    return min(MOST_GROUPS, max(FEWEST_GROUPS, int((rows / rows_per_file) ** (1 / len(PLACES)))))


def value_groups(fact: DataFrame, groups: int) -> DataFrame:
    """(filter_column, filter_value, headcount, value_group, groups) of every dimension key in use."""
    stacked = fact.select(*KEYS).unpivot([], KEYS, "filter_column", "filter_value")
    ranked = ranked_histogram(value_histogram(stacked, "filter_value", ["filter_column"]), ["filter_column"])
    # The middle of a value's rows decides, so a value with most of the rows has few others beside it.
    middle = (F.col("_cum") - F.col("_c") / 2) / F.col("_n")
    return ranked.select("filter_column", F.col("_v").alias("filter_value"), F.col("_c").alias("headcount"),
                         F.floor(middle * groups).cast("int").alias("value_group"), F.lit(groups).alias("groups"))


def id_group(employee_id: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(employee_id), F.lit(groups)).cast("int")


def folder_group(column: str, groups: int) -> Column:
    """The group of ``column`` that a folder's number stands for."""
    return F.expr(f"cast(folder div {groups ** PLACES[column]} % {groups} as int)")


def publish_for_filters(star: Star, warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Writes and publishes the fact in this layout; returns what a filter on each dimension key reads.

    One row per key column and value: its headcount, and all rows in the folders that a
    read by :func:`read_filtered` opens.
    """
    run_id = warehouse.new_run_id()
    groups = group_count(star.rows["fact_employee"], rows_per_file)
    found = warehouse.stage(MART, FILTER_GROUPS, value_groups(star.fact, groups), run_id)
    values = warehouse.read_staged(found)

    rows, folder = star.fact, id_group(F.col(ID), groups) * groups ** PLACES[ID]
    for key in KEYS:
        own = values.where(F.col("filter_column") == key).select(
            F.col("filter_value").alias(key), F.col("value_group").alias(f"_{key}"))
        rows = rows.join(sized_broadcast(own, rows=found.rows), key)
        folder = folder + F.col(f"_{key}") * groups ** PLACES[key]
    # Ranges of folder and id: a large folder is spread over tasks, and small ones share a task.
    order = ["folder", ID]
    laid_out = (rows.select(*FACT_COLUMNS, folder.cast("int").alias("folder"))
                    .repartitionByRange(*order).sortWithinPartitions(*order))
    staged = warehouse.stage(MART, FACT_BY_FILTERS, laid_out, run_id, partition_by=["folder"], options={
        "maxRecordsPerFile": rows_per_file,
        f"parquet.bloom.filter.enabled#{ID}": "true",
        f"parquet.bloom.filter.expected.ndv#{ID}": min(rows_per_file, star.rows["fact_employee"] // groups ** len(PLACES) + 1)})
    if staged.rows != star.rows["fact_employee"]:
        raise RuntimeError(f"{staged.rows} rows were written of a fact of {star.rows['fact_employee']}")
    warehouse.publish(run_id, [found, staged])

    stored = warehouse.spark.read.schema(laid_out.schema).parquet(staged.path)
    sizes = stored.groupBy("folder").agg(F.count(F.lit(1)).alias("rows"))
    opened = (sizes.select("rows", F.explode(F.array(*[F.struct(
                  F.lit(key).alias("filter_column"), folder_group(key, groups).alias("value_group")) for key in KEYS])).alias("g"))
                   .groupBy("g.filter_column", "g.value_group").agg(F.sum("rows").alias("rows_read")))
    return (values.join(F.broadcast(opened), ["filter_column", "value_group"])
                  .select("filter_column", "filter_value", "headcount", "rows_read").orderBy("filter_column", "filter_value"))


def read_filtered(warehouse: Warehouse, column: str, value: int | str) -> DataFrame:
    """The published fact rows whose ``column``, a dimension key or employee_id, has this value."""
    rows = warehouse.read(MART, FACT_BY_FILTERS)
    known = warehouse.read(MART, FILTER_GROUPS)
    if column != ID:
        known = known.where((F.col("filter_column") == column) & (F.col("filter_value") == value))
    found = known.select("value_group", "groups").first()
    if found is None:
        return rows.where(F.lit(False)).select(*FACT_COLUMNS)
    group = id_group(F.lit(value), found["groups"]) if column == ID else F.lit(found["value_group"])
    return rows.where((folder_group(column, found["groups"]) == group) & (F.col(column) == value)).select(*FACT_COLUMNS)
