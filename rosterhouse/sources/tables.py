"""Readers of the source tables, one Parquet table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.schemas import RAW_FIELDS


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spreads an input read as fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group is read by a single task, and
    every narrow step after the scan would stay in that task. Large inputs
    already arrive in many splits and are left as they are, so this never
    shuffles a big table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spread_small_input(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"))


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the 15 raw columns in delivery order with their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in RAW_FIELDS])


def read_employee_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw landing layer: one row per delivered employee record."""
    return conform_raw(read_table(spark, base_dir, "employee_records"))


def read_reference_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed code lists (job levels, ratings, statuses, work modes)."""
    return read_table(spark, base_dir, "hr_reference_codes").select(
        "list_name", "code", "position", F.col("score").cast("smallint").alias("score")
    )


def read_extract_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered CSV extract files, one row per file with its whole text."""
    return read_table(spark, base_dir, "hr_extract_files").select(
        "file_name", "received_at", "content"
    )


def read_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes after hire, one row per change as it was entered."""
    return read_table(spark, base_dir, "employee_status_changes").select(
        "change_id", "employee_id", "effective_on", "status"
    )
