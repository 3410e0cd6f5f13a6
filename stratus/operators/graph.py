"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node next to it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").filter(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them.  Edges run from large to small."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected graph of ``src``-``dst`` edges.

    ``component`` is the smallest node reachable.  Alternating large-star and
    small-star steps (Kiveris et al., 2014) halve the length of chains, so the
    number of rounds grows with the logarithm of the longest path, and they run
    until no edge changes.  No step gathers the neighbours of a node: each is a
    minimum per node and a join.  Self-loops keep single nodes in the result;
    edges with a null end are ignored.
    """
    known = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = known.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    now = cut_lineage(known.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    seen = None
    while True:
        now = cut_lineage(_small_star(_large_star(now)))
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (nodes.join(now, nodes["node"] == now["u"], "left")
                 .select("node", F.coalesce("v", "node").alias("component")))
