"""Tables that the corpus operators write between their stages."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.session import new_run_dir

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _located(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new folder of the cluster's shared folder and reads it back.

    What follows then starts from files that every executor can read, so a lost
    executor costs only its running tasks. The folder is deleted by ``release``,
    or else when the application ends.
    """
    spark = df.sparkSession
    name = new_run_dir(spark, purpose)
    df.write.parquet(name)
    system, path = _located(spark, name)
    system.deleteOnExit(path)
    table = spark.read.schema(df.schema).parquet(name)
    _written[table] = name
    return table


def release(*tables: DataFrame) -> None:
    """Deletes the folders of tables that ``stored`` wrote and that nothing will read again."""
    for table in tables:
        if name := _written.pop(table, None):
            system, path = _located(table.sparkSession, name)
            system.delete(path, True)
