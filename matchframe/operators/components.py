"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, persist: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every linked node of (a, b).

    Each step hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, until every node hangs on its component's smallest.
    ``persist`` writes the links of a step and reads them back, which cuts the
    lineage; it may then remove those of the step before.
    """
    edges = persist(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        count = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if count == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        state = count
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest).distinct()
        edges = persist(small)
