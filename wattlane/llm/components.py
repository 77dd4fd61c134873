"""Connected components of a graph of links, computed by Spark without gathering the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.plans.stage import stage_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select("least", "b").toDF("a", "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    return (edges.join(least, "b").filter("a != least").select("least", "a")
            .union(least.select("least", "b")).toDF("a", "b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (columns a, b) the least node it is connected to.

    Returns ``node`` and ``component``. Passes of large and small stars (Kiveris and others, 2014)
    re-link neighbourhoods to their least node, without adding links, until every node points
    straight at its component's least one. The links of each pass are written to the shared folder, so a lost executor costs a
    re-read. A node with very many links is aggregated before its rows are shuffled.
    """
    edges = stage_table(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .filter("a < b").distinct(), "links")
    while True:
        # Finished when no node both has a parent and is one, and none has two parents.
        parents = edges.groupBy("b").agg(F.count("*").alias("n"))
        inner = edges.select("a").distinct().join(parents, F.col("a") == F.col("b"), "left_semi")
        if parents.filter("n > 1").isEmpty() and inner.isEmpty():
            break
        edges = stage_table(_small_star(_large_star(edges)), "links")
    roots = edges.select("a").distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots.select("a", "a"))
