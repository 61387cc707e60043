"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node ``u`` with the smallest of itself and its neighbours ``v``; hot nodes combine before the shuffle."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``u``, ``v``); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one, then
    its smaller ones. Both keep the components and shorten all paths to the smallest node, in a number of rounds that
    grows with the logarithm of the graph's size. Links are checkpointed each round; no step gathers a node's
    neighbours in one place.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.where("v > u").join(_smallest_neighbour(both), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _smallest_neighbour(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
