"""Where jobs keep the data they write between stages."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that every executor, and
    a rerun after a lost executor, can read them back.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/rosterhouse/{purpose}/{uuid.uuid4().hex}"
