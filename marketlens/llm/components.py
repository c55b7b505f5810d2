"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def connect(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest node that each of ``n`` nodes of an in-memory graph reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
        if (root == before).all():
            return root


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b`` that is not its own root,
    where ``root`` is the smallest node it reaches.

    Alternates two steps that keep components and shrink distances: each node points its
    larger neighbours, then its smaller ones, at the smallest node next to it. The number
    of rounds grows with the logarithm of the longest path. Each round is checkpointed.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(smaller.where("a != b").distinct())
