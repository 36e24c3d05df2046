"""Connected components of an edge list as grouped joins.

Alternates the large-star and small-star rounds of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014): each round is a grouped minimum and a join over the edge list, and the number
of rounds grows with the logarithm of the component size, not its diameter.  Every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.session import cut_lineage

FILE_ROWS = 50_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node id in the component.

    ``nodes``: column ``node``; ``edges``: columns ``u``, ``v`` between nodes.
    """
    # Every round keeps edges distinct and pointing from the larger to the smaller node.
    e = cut_lineage(edges.filter(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        digest = e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if digest == seen or digest[0] == 0:
            break
        # A round never adds edges, so its result fits into as few files as the rows need.
        e, seen = cut_lineage(_small_star(_large_star(e)).coalesce(-(-digest[0] // FILE_ROWS))), digest
    # After convergence every other node points straight at its component's minimum.
    label = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(label, "node", "left").select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
