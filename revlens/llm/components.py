"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an edge list (``a``, ``b``): columns ``node`` and ``root``.

    Alternates two steps until nothing changes. Each node first ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths
    shorten geometrically and no step makes more edges than there were, so the
    number of rounds grows with the logarithm of the longest path. Each round is checkpointed to shared
    storage. Nodes without edges do not appear.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        edges = small.checkpoint()
        row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("x")).first()
        if tuple(row) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = tuple(row)
