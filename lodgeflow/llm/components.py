"""Connected groups of a link table, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.scratch import Scratch


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root`` for each node of the links ``a, b``; the root is its group's smallest node.

    Links are rewired until every node points at its root: first each node's
    larger neighbours are handed to its smallest neighbour, then its smaller
    ones are. Groups of any size take a few rounds, and a node with very many
    links is one pre-aggregated row plus a join that can be split. Links with
    NULL ends are ignored. A node linked only to itself is its own group.
    """
    links = links.where("a is not null and b is not null")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    edges = scratch.store(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(edges.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("m"))
        smaller = larger.join(smallest, "high").select(F.explode(F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e"))
        rewired = scratch.store(smaller.select("e.*").where("high <> low").distinct())
        scratch.drop(edges)
        edges = rewired
    pointers = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("root"))
    return pointers.unionAll(roots.unionAll(alone.join(pointers.select("node"), "node", "left_anti"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """The number of links and a sum over them, equal only when nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
