"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwise.llm.arrow_map import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node with an edge that isn't its component's least node: ``node`` and that least node, ``root``.

    ``edges`` has two columns of 64-bit integers in any direction; loops and
    repeated edges do no harm.  Each turn ties every node's greater
    neighbours to its least one, then its lesser ones, until all point
    straight at the root.  Turns grow with the logarithm of the size.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    now, before = checkpointed(now), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now
        before = state
        both = now.union(now.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
        tied = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("m"))
        lesser = tied.join(least, "u").where("v != m").select("v", "m")
        now = checkpointed(lesser.union(least).toDF("node", "root").distinct())
