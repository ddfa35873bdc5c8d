"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from marquee.llm.staging import staged


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of ``i`` and ``j``, pair by pair; ``label`` names each item's set by its smallest item."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, shorter := label[label]):
            label = shorter
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """For ``edges`` (a long, b long): each node and the smallest node it is connected with.

    Every node's neighbours are re-linked to the smallest of them, larger and
    smaller ones in turn, until only stars are left; the number of rounds
    grows with the logarithm of the longest path. Only sums reach the driver.
    """
    edges = staged(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = staged(both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = staged(edges.join(least, "a").selectExpr("b AS a", "m AS b").where("a <> b")
                       .unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        before = now
