"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamsheet.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest id it can reach.

    ``links`` has the columns a and b. Each round points the larger neighbours of every node at its
    smallest neighbour, then does the same for the smaller ones. The rounds needed grow with the
    logarithm of the longest chain. Links from a node to itself and null ends count for nothing.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    while not _settled(edges):
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        outward = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        lowest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = outward.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = written(inward.union(lowest.select("node", "low")).distinct(), "links")
    return edges


def _settled(edges: DataFrame) -> bool:
    """Whether every node has a single root and no root is below another."""
    below = edges.select(F.col("node").alias("id"), F.lit(1).alias("roots"), F.lit(0).alias("is_root"))
    ends = below.union(edges.select("root", F.lit(0), F.lit(1)))
    places = ends.groupBy("id").agg((F.sum("roots") + F.max("is_root")).alias("places"))
    return places.where("places > 1").agg(F.count("*")).first()[0] == 0
