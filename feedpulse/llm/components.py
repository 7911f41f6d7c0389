"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.sinks import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v), where u > v.

    The component is the smallest node reachable. Each pass first ties the
    larger neighbours of every node to its smallest neighbour, then does the
    same with the smaller ones, until every node hangs directly on its
    component's smallest. The number of passes grows with the logarithm of the
    graph's size. Passes are stored in the checkpoint folder, so a lost
    executor repeats one pass at most.
    """
    edges, before = durable(edges), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = durable(down.union(least.select("u", "m")).distinct())
