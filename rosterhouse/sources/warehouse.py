"""Published warehouse tables with safe replacement.

Every run writes its tables to folders of its own. After the run's checks
pass, one small append to the publish log switches readers to the new
folders for all tables of the run at once. A run that fails or stops before
that append changes nothing that readers see, and a rerun simply writes new
folders. Nothing is ever overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])


@dataclass
class StagedTable:
    layer: str
    name: str
    path: str
    rows: int


class Warehouse:
    """Layers of tables under one root folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_published"
        # Folders that this object wrote, with their runs: the only ones it ever deletes.
        self._written: dict[str, str] = {}

    @staticmethod
    def new_run_id() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def table_path(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{name}/run={run_id}"

    def stage(self, layer: str, name: str, df: DataFrame, run_id: str,
              partition_by: Sequence[str] = (), count: bool = True,
              options: Mapping[str, str | int] | None = None) -> StagedTable:
        """Writes ``df`` to this run's folder for the table; readers do not see it yet."""
        path = self.table_path(layer, name, run_id)
        self._written[path] = run_id
        # The row count is observed while writing, so it costs no extra job.
        observed = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(observed.get["rows"]) if count else -1
        return StagedTable(layer, name, path, rows)

    def stage_many(self, layer: str, tables: dict[str, DataFrame], run_id: str,
                   parallel: int = 8) -> dict[str, StagedTable]:
        """Stages independent tables as concurrent Spark jobs; small ones then share the cluster."""
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {name: pool.submit(self.stage, layer, name, df, run_id)
                       for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def read_staged(self, staged: StagedTable) -> DataFrame:
        return self.spark.read.parquet(staged.path)

    def discard(self, staged: StagedTable) -> None:
        """Deletes a table that this run staged for its own use and never published."""
        system, path = self._locate(staged.path)
        system.delete(path, True)

    def stored_bytes(self) -> dict[str, int]:
        """Bytes that each run of this object still stores."""
        found = dict.fromkeys(self._written.values(), 0)
        for path, run_id in self._written.items():
            system, located = self._locate(path)
            if system.exists(located):
                found[run_id] += system.getContentSummary(located).getLength()
        return found

    def remove_replaced(self, waiting_s: float = 86_400) -> dict[str, int]:
        """Deletes the tables that readers no longer see, and returns the bytes freed of each run.

        Only what this object wrote is deleted. A run that published nothing may have
        failed or still be at work: its tables go once nothing was written to them for
        ``waiting_s`` seconds.
        """
        log = self._log()
        if log is None:
            return dict.fromkeys(self._written.values(), 0)
        newest = Window.partitionBy("layer", "table_name").orderBy(F.col("published_at").desc(), F.col("run_id").desc())
        rows = log.select("path", "run_id", (F.row_number().over(newest) == 1).alias("current")).collect()
        # A published path may be a part of the folder that was written.
        current, published = [r["path"] for r in rows if r["current"]], {r["run_id"] for r in rows}
        before = self.stored_bytes()
        for path, run_id in self._written.items():
            system, located = self._locate(path)
            if any(f"{c}/".startswith(f"{path}/") for c in current) or not system.exists(located):
                continue
            idle = time.time() - system.getFileStatus(located).getModificationTime() / 1000
            if run_id in published or idle >= waiting_s:
                system.delete(located, True)
        after = self.stored_bytes()
        return {run_id: size - after[run_id] for run_id, size in before.items()}

    def _locate(self, name: str):
        """The file system of a path, and the path as it takes it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def publish(self, run_id: str, tables: Sequence[StagedTable]) -> None:
        """Switches readers to the staged tables, all in one append to the log."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(t.layer, t.name, t.path, run_id, int(t.rows), now) for t in tables]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _log(self) -> DataFrame | None:
        system, path = self._locate(self.log_path)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path) if system.exists(path) else None

    def current(self, layer: str, name: str) -> StagedTable | None:
        log = self._log()
        if log is None:
            return None
        row = (log.where((F.col("layer") == layer) & (F.col("table_name") == name))
                  .orderBy(F.col("published_at").desc(), F.col("run_id").desc())
                  .select("path", "row_count").first())
        return None if row is None else StagedTable(layer, name, row["path"], row["row_count"])

    def read(self, layer: str, name: str) -> DataFrame:
        cur = self.current(layer, name)
        if cur is None:
            raise LookupError(f"no published table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(cur.path)

    def published_counts(self) -> DataFrame:
        """(layer, table_name, row_count) of the tables readers currently see."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "layer string, table_name string, row_count bigint")
        w = Window.partitionBy("layer", "table_name").orderBy(F.col("published_at").desc(),
                                                             F.col("run_id").desc())
        return (log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                   .select("layer", "table_name", "row_count"))
