"""One label for all spelling variants of it."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterhouse.operators.relational import sized_broadcast

LABEL_COLUMNS = ("department", "job_level", "status", "work_mode", "performance_rating", "country", "city")

# Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_spelling(label: str) -> str:
    """The label without accents, capitals and surplus white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", label) if unicodedata.category(c)[0] != "M")
    return WHITE_SPACE.sub(" ", letters.lower()).strip(" ")


def spelling_key(label: Column) -> Column:
    """What all variants of a label share; Spark has no function that decomposes characters."""
    @F.pandas_udf("string")
    def key(labels: pd.Series) -> pd.Series:
        return labels.map(plain_spelling)
    return key(label)


def conformed_labels(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """(column_name, label, rows, conformed_label) of every distinct label.

    Variants take the spelling of the code list named like the column, else the most
    frequent one; ties go to the lowest by code point.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in LABEL_COLUMNS])
    labels = (raw.select(F.explode(cells).alias("cell")).select("cell.*").where(F.col("label").isNotNull())
                 .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("_key", spelling_key(F.col("label"))))
    listed = (codes.where(F.col("list_name").isin(*LABEL_COLUMNS) & F.col("code").isNotNull())
                   .withColumn("_key", spelling_key(F.col("code")))
                   .groupBy(F.col("list_name").alias("column_name"), "_key")
                   .agg(F.min(F.struct("position", "code"))["code"].alias("_code")))
    common = Window.partitionBy("column_name", "_key").orderBy(F.col("rows").desc(), "label")
    return labels.join(F.broadcast(listed), ["column_name", "_key"], "left").select(
        "column_name", "label", "rows", F.coalesce("_code", F.first("label").over(common)).alias("conformed_label"))


def with_conformed_labels(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """The raw rows with each label replaced by its conformed one.

    Only labels that change are looked up, and these are rare spellings.
    """
    changed = labels.where(F.col("label") != F.col("conformed_label"))
    sizes = {r["column_name"]: r["count"] for r in changed.groupBy("column_name").count().collect()}
    rows = raw
    for name, size in sizes.items():
        lookup = changed.where(F.col("column_name") == name).select(F.col("label").alias(name), "conformed_label")
        rows = (rows.join(sized_broadcast(lookup, rows=size), name, "left")
                    .withColumn(name, F.coalesce("conformed_label", name)).drop("conformed_label"))
    return rows.select(*raw.columns)
