"""Turns raw documents into token ids for training, stage by stage.

Every stage takes (spark, documents, folder of source tables) and gets what the
stage before it kept. ``run`` stores each result before the next stage reads it.
Null texts count as empty, repeated rows are treated each like any other until the
near-duplicates go, other columns pass through, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterhouse.llm.mixture import mixed_documents
from rosterhouse.llm.quality import good_documents
from rosterhouse.llm.secrets import redacted_documents
from rosterhouse.llm.simhash import drop_near_duplicates
from rosterhouse.llm.storage import stored
from rosterhouse.llm.tokens import encoded_documents, read_ranks
from rosterhouse.session import new_run_dir
from rosterhouse.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` of their present texts, if they have that column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _measured(redacted_documents(docs, new_run_dir(spark, "secret-ledger")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return _measured(mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encoded_documents(docs, read_ranks())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_copies),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the cleaned and mixed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
