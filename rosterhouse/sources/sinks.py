"""Writers of the clean layer for other consumers, and CSV readers.

``export_csv`` writes standard CSV: a header line per file, NULL as an
unquoted empty field, the empty string as ``""``, quotes doubled, and
nothing trimmed. ``read_clean_csv`` reads it back to the same rows.
``write_clustered`` lays a table out for selective reads: one folder per
partition value and rows sorted within each file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterhouse.schemas import CLEAN_SCHEMA

# Timestamps keep their microseconds in CSV text.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for a quoted empty field while reading; private-use characters.
EMPTY_MARK = "\ue000\ue001"

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, max_records_per_file: int = 250_000) -> None:
    """Writes ``df`` as a folder of CSV files, each with a header line.

    A file whose fields may hold line breaks is read by one task, so the size of files is limited.
    """
    df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", max_records_per_file).mode("errorifexists").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV written by :func:`export_csv` with a declared schema, failing on bad values."""
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
               .option("multiLine", True).option("mode", "FAILFAST")
               .option("emptyValue", EMPTY_MARK).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, CLEAN_SCHEMA)


def write_clustered(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str],
                    max_records_per_file: int = 5_000_000) -> None:
    """One folder per ``partition_by`` value (NULL in its own), rows sorted by ``sort_by`` in each file.

    Rows are range partitioned on (partition column, sort columns), so a large
    partition value is spread over several tasks instead of one.
    """
    keys = [partition_by, *sort_by]
    laid_out = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(
        *[F.col(k).asc_nulls_first() for k in keys])
    (laid_out.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
             .partitionBy(partition_by).parquet(path))


def read_clustered(spark: SparkSession, path: str, columns: Sequence[str], partition_by: str,
                   partition_type: str = "int") -> DataFrame:
    """Reads a table written by :func:`write_clustered` with its columns in their original order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(partition_type).alias(c) if c == partition_by else F.col(c)
                       for c in columns])


def read_extracts_inferred(spark: SparkSession, files: DataFrame, landing: str) -> DataFrame:
    """Lands each extract's text as its own CSV file and reads the files with Spark's CSV
    reader: names from the header, types inferred from the values."""
    (files.select("file_name", "content").repartition("file_name")
          .write.partitionBy("file_name").option("lineSep", "\n").text(landing))
    return (spark.read.option("header", True).option("inferSchema", True)
                 .option("multiLine", True).option("escape", '"').option("quote", '"')
                 .csv(landing))
