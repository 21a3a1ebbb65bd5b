"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges(a, b)`` with the smallest node of its component: ``node``, ``component``.

    Alternates two steps until nothing changes: every node links its larger neighbours, and then its smaller
    ones, to the smallest node it knows. Edges never grow in number, and a path of n nodes takes about log n
    turns. Only per-node minima are shuffled and joined back, so a node with very many neighbours is never
    gathered in one place. Nodes named by no edge, and edges with a null end, are left out.
    """
    shared_dir(edges.sparkSession)
    current = edges.select("a", "b").where("a != b").distinct()
    size = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        downward = larger.distinct()
        least = downward.groupBy("a").agg(F.min("b").alias("m"))
        smaller = downward.join(least, "a")
        linked = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smaller.select("a", "m"))
        current = linked.where("a != b").distinct().checkpoint()
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == size:
            break
        size = state
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
