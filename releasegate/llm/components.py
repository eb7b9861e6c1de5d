"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import saved


def connected(edges: DataFrame) -> DataFrame:
    """Every node of ``edges (a, b)`` with a ``root`` that its component shares.

    In each step a node joins the neighbour of the lowest rank, itself included,
    and edges move to the joined nodes. Ranks are hashes, so a chain of nodes
    shrinks by a constant share as fast as a star does, and the steps grow with
    the logarithm of the longest path. A node with very many neighbours is
    reduced by partial minima before it is shuffled.
    """
    edges = saved(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().select("node", F.col("node").alias("root"))
    labels = saved(labels, "labels")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("rank"), "b")).alias("near"))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("b"))
        joined = saved(near.select("a", F.least("near", own)["b"].alias("to")), "joined")
        labels = saved(
            labels.join(joined.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "labels"
        )
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = saved(
            edges.join(joined, "a").join(ends, "b").where("to <> to_b").select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(),
            "edges",
        )
    return labels
