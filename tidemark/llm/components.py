"""Connected components of a link table, by rounds of star contraction.

Each round links every node to the least node near it and is written to the shared
folder, so a lost executor costs one round at most.  Hubs are joined, not gathered,
so a node with very many links isn't held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.files import written


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links each neighbour of a node, and the node, to the least of them all.

    With ``larger_only``, all neighbours count but only those greater than the node
    are linked anew; else only the smaller neighbours count.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(turned) if larger_only else turned.where("a > b").unionByName(links.where("a > b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = near.join(least, "a")
    if larger_only:
        out = linked.where("b > a").select(F.col("least").alias("a"), "b")
    else:
        out = linked.select(F.col("least").alias("a"), "b").unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return out.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node is either a centre or linked to one centre only."""
    ends = links.select(F.col("b").alias("node"), F.lit(1).alias("to"), F.lit(0).alias("centre"))
    ends = ends.unionByName(links.select(F.col("a").alias("node"), F.lit(0).alias("to"), F.lit(1).alias("centre")))
    return ends.groupBy("node").agg(F.sum("to").alias("to"), F.max("centre").alias("centre")).where("to + centre > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """A row per node of ``links`` (a, b): node, and component, the least node it can reach.

    Links to itself and repeated links change nothing; a node without other links has no row.
    """
    links = written(links.where("a != b").distinct(), "links")
    while True:
        links = written(_to_least(_to_least(links, True), False), "links")
        if _settled(links):
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
