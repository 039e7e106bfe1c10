"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.scratch import Scratch


def settled(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no larger one, or only larger ones."""
    smaller = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
               .union(links.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
    return smaller.where((F.col("up") > 0) & (F.col("up") + F.col("down") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``): root is the component's smallest node.

    Large-star and small-star steps take turns: each node hands its smallest neighbour to its larger, then to its
    smaller neighbours, until all links point at the roots. The number of turns grows with the logarithm of the
    longest path, every turn is written, and a node with many neighbours only ever costs aggregations and joins.
    """
    scratch = Scratch(links.sparkSession)
    links = scratch.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = scratch.write(small.select("x.a", "x.b").where("a != b").distinct(), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
