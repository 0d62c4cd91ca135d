"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlake.session import materialize


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its least node.

    Each round points the larger neighbours of a node at its least neighbour, then
    does the same for the smaller ones, until every node points at its component's
    least node.  Rounds grow with the logarithm of the longest chain.  Every round is
    a written table, so a lost executor costs a re-read; only a row count and a
    checksum reach the driver.  Repeated links count once; links of a node to itself
    and links with a null end are ignored.
    """
    x, y = F.col(a), F.col(b)
    nodes = links.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).where(x != y)
    edges, seen = materialize(nodes.distinct(), "components"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        seen = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").where("v > m").select("v", "m")
        edges = materialize(small.union(root).distinct().toDF("u", "v"), "components")
