"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equirank.runtime import materialize


HOT_NODES = 1024


def _smallest(edges: DataFrame) -> DataFrame:
    """Of every node, the smallest of itself and its neighbours in ``(node, other)``, and the number of its links."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count("*").alias("links"))


def _with_smallest(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges`` with ``least`` of their nodes.

    Those of the HOT_NODES nodes with the most links are broadcast, so that the
    links of such a node stay where they are; the others are shuffled.
    """
    hot = F.broadcast(least.orderBy(F.desc("links"), "node").limit(HOT_NODES).select("node", "least"))
    marked = edges.join(hot, "node", "left")
    rest = marked.where("least is null").drop("least").join(least.select("node", "least"), "node")
    return marked.where("least is not null").unionByName(rest)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for nodes with ``(node, other)`` links.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then ties its smaller neighbours to it.
    Each pass writes its links in the shared folder, and no pass makes more of
    them than there were, whatever a node's number of neighbours. Links of a
    node with itself and repeated links change nothing.
    """
    edges = materialize(links.select("node", "other").where("node != other").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (_with_smallest(both, _smallest(both)).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _smallest(large)
        small = (_with_smallest(large, least).where("other != least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .union(least.select("node", "least")).where("node != other").distinct())
        edges = materialize(small, "links")
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if new == state:
            break
        state = new
    return edges.select("node", F.col("other").alias("component")).union(
        edges.select("other", "other").distinct())
