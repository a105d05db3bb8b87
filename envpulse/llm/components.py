"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.llm.batches import saved


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``size`` nodes reaches over the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``: long); the root is the smallest node reached.

    Each round ties the larger neighbours of a node, then its smaller ones, to
    the smallest neighbour, until all components are stars.  Minima are
    combined before the shuffle, so a node may have any number of links.  Every
    round ends in the shared checkpoint folder.
    """
    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        both = edges.join(low, "a")
        if larger:
            return both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The node itself is tied as well; in the join it is the neighbour that stands for the minimum.
        return both.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, now = None, state(edges)
    while now != before and now[0]:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = tied(around, larger=True).where("a <> b").distinct()
        edges = saved(tied(stars, larger=False).where("a <> b").distinct())
        before, now = now, state(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
