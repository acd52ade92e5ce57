"""Structured Streaming ingest of extract files.

Each arriving row is one whole CSV file, so parsing and the accept-or-reject
decision are stateless per row (see :mod:`rosterhouse.sources.extracts`). One
query parses every file once and appends the result to a Parquet sink; two
more read that sink and append the accepted records and the names of rejected
files to theirs. The sinks' commit logs make every micro-batch land exactly
once, a file's records whole or not at all; a restart from the checkpoints
resumes after the last committed batch, so no file is lost or loaded twice.
Late files are simply loaded when they arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rosterhouse.plans.ingest import RAW, RAW_TABLE
from rosterhouse.sources.extracts import parse_extract_files, rejected_files, typed_records
from rosterhouse.sources.warehouse import StagedTable, Warehouse

FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])


def read_extract_stream(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of extract-file rows dropped as Parquet files into ``landing_dir``."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


@dataclass
class ExtractIngest:
    parsing: StreamingQuery
    records: StreamingQuery
    rejects: StreamingQuery

    def await_stopped(self) -> None:
        """Waits until all queries have stopped, by themselves or on request."""
        for query in (self.parsing, self.records, self.rejects):
            query.awaitTermination()


def start_extract_ingest(files: DataFrame, raw_path: str, rejects_path: str,
                         checkpoint_dir: str, available_now: bool = True,
                         processing_time: str | None = None) -> ExtractIngest:
    """Starts appending accepted records to ``raw_path`` and rejected files to ``rejects_path``.

    With ``available_now`` the queries process every file present and stop;
    otherwise they keep running on ``processing_time`` triggers. Parsed files are
    kept in ``checkpoint_dir``.
    """
    spark, parsed_path = files.sparkSession, f"{checkpoint_dir}/parsed_files"
    parsed = parse_extract_files(files)

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                    .option("path", path).option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    parsing = start(parsed, parsed_path, "parsing")
    if available_now:
        parsing.awaitTermination()  # the other queries take what is there when they start
    folder = spark._jvm.org.apache.hadoop.fs.Path(parsed_path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    stored = spark.readStream.schema(parsed.schema).parquet(parsed_path)
    return ExtractIngest(parsing, records=start(typed_records(stored), raw_path, "records"),
                         rejects=start(rejected_files(stored), rejects_path, "rejects"))


def ingest_into_raw_layer(files: DataFrame, warehouse: Warehouse) -> None:
    """Loads the extract files that have arrived since the last call into the warehouse's raw layer.

    The stream keeps one folder per table, to which each call adds. Publishing that
    folder makes it the raw layer, in place of an earlier batch load.
    """
    paths = {name: warehouse.table_path(RAW, name, "stream") for name in (RAW_TABLE, "rejected_files")}
    start_extract_ingest(files, *paths.values(), f"{warehouse.root}/_stream").await_stopped()
    warehouse.publish("stream", [StagedTable(RAW, name, path, warehouse.spark.read.parquet(path).count())
                                 for name, path in paths.items()])
