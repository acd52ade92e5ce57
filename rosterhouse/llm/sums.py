"""Sums of matrices over the partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a list column is present and holds numbers only."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(number, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as a matrix; shorter lists end in zeros, longer ones are cut."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    if len(values) and (np.diff(ends) == width).all():
        return values[ends[0]:ends[-1]].reshape(-1, width).astype(np.float64)
    out = np.zeros((len(column), width))
    for i, (s, e) in enumerate(zip(ends[:-1], ends[1:])):
        out[i, :min(e - s, width)] = values[s:min(e, s + width)]
    return out


def summed_matrix(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], rows: int, cols: int) -> np.ndarray:
    """The sum of ``part`` over all batches of ``df``, a matrix of a fixed size.

    Each partition sums its own batches; the row i of all those sums is then added
    up in one task for each i. Only the result comes to the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, cols))
        for batch in batches:
            if batch.num_rows:
                total += part(batch)
        yield pa.record_batch([pa.array(range(rows), pa.int32()), pa.array(list(total))], names=["i", "values"])

    def add(table: pa.Table) -> pa.Table:
        total = np.add.reduce([np.asarray(v.values) for v in table.column("values")])
        return pa.table({"i": table.column("i").slice(0, 1), "values": pa.array([total])})

    schema = "i int, values array<double>"
    total = np.zeros((rows, cols))
    for row in df.mapInArrow(sums, schema).groupBy("i").applyInArrow(add, schema).collect():
        total[row["i"]] = row["values"]
    return total


def summed_vector(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part`` over all batches of ``df``, a vector of a fixed size.

    Each partition sends one row for each element; Spark adds them up by element.
    The sum keeps the type of ``part``: float64, or int64 for exact sums.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            whole = total.dtype.kind == "i"
            yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(total if whole else [None] * size, pa.int64()),
                                   pa.array([None] * size if whole else total, pa.float64())], names=["i", "whole", "value"])

    added = df.mapInArrow(sums, "i int, whole long, value double").groupBy("i").agg(F.sum("whole"), F.sum("value"))
    found = {i: value if whole is None else whole for i, whole, value in added.collect()}
    return np.array([found.get(i, 0) for i in range(size)])
