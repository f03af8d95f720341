"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.session import checkpoint_root


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node either points at one smaller node or is pointed at."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    degree = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degree.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    `links` has two columns of one type, in any order, possibly repeated; links with a
    null end and links of a node to itself are ignored. Each step sends a node's
    neighbours to the smallest of them, so chains shrink by half or more.
    """
    checkpoint_root(links.sparkSession)
    a, b = map(F.col, links.columns)
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where((a != b)).distinct().checkpoint()
    while not _is_stars(edges):
        # Larger neighbours of a node move to the smallest in its neighbourhood.
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("first"))
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("hi"), F.col("first").alias("lo"))
        large = large.distinct().checkpoint()
        # Smaller neighbours of a node move to the smallest of them, the node too.
        smallest = large.groupBy("hi").agg(F.min("lo").alias("first"))
        moved = large.join(smallest, "hi").where("lo != first").select(F.col("lo").alias("hi"), F.col("first").alias("lo"))
        edges = moved.unionAll(smallest.select("hi", F.col("first").alias("lo"))).distinct().checkpoint()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
