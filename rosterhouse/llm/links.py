"""Linked nodes: links that span a block of matches, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterhouse.llm.storage import stored


def spanning_links(hits: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes as all matches of a block.

    ``hits[i, j]`` says that ``rows[i]`` and ``cols[j]`` match. A group of n
    copies has about n * n / 2 matches but needs only n - 1 links.
    """
    r, c = np.flatnonzero(hits.any(axis=1)), np.flatnonzero(hits.any(axis=0))
    hits, rows, cols = hits[np.ix_(r, c)], rows[r], cols[c]
    if np.count_nonzero(hits) <= len(r) + len(c):
        i, j = np.nonzero(hits)
        return rows[i], cols[j]
    free_rows, free_cols = np.ones(len(r), bool), np.ones(len(c), bool)
    tails, heads = [], []
    while free_rows.any():
        start = int(free_rows.argmax())
        free_rows[start] = False
        front = np.array([start])
        while front.size:
            new_cols = np.flatnonzero(hits[front].any(axis=0) & free_cols)
            free_cols[new_cols] = False
            front = np.flatnonzero(hits[:, new_cols].any(axis=1) & free_rows)
            free_rows[front] = False
            found = np.concatenate([cols[new_cols], rows[front]])
            heads.append(found)
            tails.append(np.full(len(found), rows[start]))
    return np.concatenate(tails), np.concatenate(heads)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as (node, root) with the smallest node as root.

    ``links`` has the columns ``a`` and ``b`` (long). Rounds of large-star and
    small-star steps turn the links into stars around the smallest node of each
    component. Every step is a grouped minimum and a join on the node, so no
    component has to fit into one task, and each round's links are stored.
    Nodes without a link, or linked only with themselves, have no row; links
    with a null end are ignored.
    """
    edges = (links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .where("a IS NOT NULL AND b IS NOT NULL AND hi <> lo").distinct())
    edges, before = _kept(edges), None
    while True:
        edges, digest = edges
        if digest == before or digest[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = digest
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(nearest, "node")
                     .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
        nearest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(nearest, "hi")
                      .select(F.explode(F.array(F.struct("hi", "least"),
                                                F.struct(F.col("lo").alias("hi"), "least"))).alias("s"))
                      .select("s.hi", F.col("s.least").alias("lo")).where("hi <> lo").distinct())
        edges = _kept(small)


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    # The count and the combined hash tell whether a round changed any link.
    seen = Observation()
    table = stored(edges.observe(seen, F.count(F.lit(1)).alias("n"),
                                 F.coalesce(F.bit_xor(F.xxhash64("hi", "lo")), F.lit(0)).alias("x")), "links")
    return table, (seen.get["n"], seen.get["x"])
