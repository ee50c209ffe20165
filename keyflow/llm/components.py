"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from keyflow.llm.tables import cut_lineage


class Groups:
    """Union-find over the numbers 0 to n - 1 within one task; a group is known by its smallest number."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)

    def labels(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))], np.int64)


def components(edges: DataFrame) -> DataFrame:
    """Each node of edges (a, b) with the smallest node that links reach from it.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Edges never multiply, long chains shrink to half
    in each round, and a node with very many neighbours is only ever aggregated and joined.
    Returns node and component; nodes without edges don't appear.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = cut_lineage(pairs), None
    while True:
        new = pairs.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("code")).first()
        if state == new:
            break
        state = new
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        pairs = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        handed = pairs.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        pairs = cut_lineage(handed.select("x.a", F.col("x.low").alias("b")).filter("a <> b").distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
